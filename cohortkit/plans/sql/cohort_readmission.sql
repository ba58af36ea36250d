-- Surviving adult admissions labelled 1 when another kept admission of the patient
-- starts after discharge and within 30 days; the patient's last admission is 0.
WITH v AS (
  SELECT a.subject_id, a.hadm_id AS visit_id, a.hadm_id, a.admittime AS admit_ts, a.dischtime AS disch_ts,
         CAST(floor(date_diff('microsecond', a.admittime, a.dischtime) / 86400000000) AS DOUBLE) AS los,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance
  FROM admissions a JOIN patients p ON p.subject_id = a.subject_id
  WHERE p.anchor_age >= 18 AND a.hospital_expire_flag = 0
    AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL)
SELECT v.*,
       CASE WHEN EXISTS (SELECT 1 FROM v w WHERE w.subject_id = v.subject_id
                           AND (w.admit_ts > v.admit_ts OR (w.admit_ts = v.admit_ts AND w.visit_id > v.visit_id))) = FALSE
            THEN 0
            WHEN EXISTS (SELECT 1 FROM v w WHERE w.subject_id = v.subject_id AND w.visit_id <> v.visit_id
                           AND w.admit_ts > v.disch_ts AND w.admit_ts <= v.disch_ts + INTERVAL 30 DAY)
            THEN 1 ELSE 0 END AS label
FROM v
