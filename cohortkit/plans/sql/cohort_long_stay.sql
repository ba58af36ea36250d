-- Adult ICU stays labelled 1 when the stay lasts more than 3 days.
SELECT s.subject_id, s.stay_id AS visit_id, s.hadm_id, s.intime AS admit_ts, s.outtime AS disch_ts, s.los,
       p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance,
       CASE WHEN s.los > 3 THEN 1 ELSE 0 END AS label
FROM icustays s
JOIN patients p ON p.subject_id = s.subject_id
JOIN admissions a ON a.hadm_id = s.hadm_id
WHERE p.anchor_age >= 18 AND s.intime IS NOT NULL AND s.outtime IS NOT NULL AND s.los IS NOT NULL
