-- ICU stays missing their in time, out time or length of stay, with the first reason.
SELECT stay_id AS visit_id, subject_id,
       CASE WHEN intime IS NULL THEN 'null_admit' WHEN outtime IS NULL THEN 'null_disch' ELSE 'null_los' END AS reason
FROM icustays
WHERE intime IS NULL OR outtime IS NULL OR los IS NULL
