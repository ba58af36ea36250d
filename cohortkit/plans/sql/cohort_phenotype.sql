-- Heart-failure (I50) admissions of surviving adults, labelled for a heart-failure
-- readmission within 30 days; the disease filter comes before labelling.
WITH icd AS (SELECT *, row_number() OVER () - 1 AS map_ord FROM icd_map),
lookup AS (SELECT diagnosis_code, arg_min_null(icd10cm, map_ord) AS icd10 FROM icd GROUP BY diagnosis_code),
conv AS (
  SELECT d.hadm_id, CASE WHEN d.icd_version = 9 THEN l.icd10 ELSE d.icd_code END AS converted
  FROM diagnoses_icd d LEFT JOIN lookup l ON d.icd_version = 9 AND l.diagnosis_code = substr(d.icd_code, 1, 3)),
hf AS (SELECT DISTINCT hadm_id FROM conv WHERE substr(converted, 1, 3) = 'I50'),
v AS (
  SELECT a.subject_id, a.hadm_id AS visit_id, a.hadm_id, a.admittime AS admit_ts, a.dischtime AS disch_ts,
         CAST(floor(date_diff('microsecond', a.admittime, a.dischtime) / 86400000000) AS DOUBLE) AS los,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance
  FROM admissions a JOIN patients p ON p.subject_id = a.subject_id
  WHERE p.anchor_age >= 18 AND a.hospital_expire_flag = 0
    AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
    AND a.hadm_id IN (SELECT hadm_id FROM hf))
SELECT v.*,
       CASE WHEN EXISTS (SELECT 1 FROM v w WHERE w.subject_id = v.subject_id
                           AND (w.admit_ts > v.admit_ts OR (w.admit_ts = v.admit_ts AND w.visit_id > v.visit_id))) = FALSE
            THEN 0
            WHEN EXISTS (SELECT 1 FROM v w WHERE w.subject_id = v.subject_id AND w.visit_id <> v.visit_id
                           AND w.admit_ts > v.disch_ts AND w.admit_ts <= v.disch_ts + INTERVAL 30 DAY)
            THEN 1 ELSE 0 END AS label
FROM v
