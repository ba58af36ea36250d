-- Readmission cohort with prior admissions, diagnosis categories known at discharge and drugs of the admission.
WITH v AS (
  SELECT a.subject_id, a.hadm_id AS visit_id, a.hadm_id, a.admittime AS admit_ts, a.dischtime AS disch_ts,
         CAST(floor(date_diff('microsecond', a.admittime, a.dischtime) / 86400000000) AS DOUBLE) AS los,
         p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance
  FROM admissions a JOIN patients p ON p.subject_id = a.subject_id
  WHERE p.anchor_age >= 18 AND a.hospital_expire_flag = 0
    AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL),
cohort AS (SELECT v.*,
       CASE WHEN EXISTS (SELECT 1 FROM v w WHERE w.subject_id = v.subject_id
                           AND (w.admit_ts > v.admit_ts OR (w.admit_ts = v.admit_ts AND w.visit_id > v.visit_id))) = FALSE
            THEN 0
            WHEN EXISTS (SELECT 1 FROM v w WHERE w.subject_id = v.subject_id AND w.visit_id <> v.visit_id
                           AND w.admit_ts > v.disch_ts AND w.admit_ts <= v.disch_ts + INTERVAL 30 DAY)
            THEN 1 ELSE 0 END AS label
FROM v),
icd AS (SELECT *, row_number() OVER () - 1 AS map_ord FROM icd_map),
lookup AS (SELECT diagnosis_code, arg_min_null(icd10cm, map_ord) AS icd10 FROM icd GROUP BY diagnosis_code),
roots AS (
  SELECT DISTINCT d.hadm_id, substr(CASE WHEN d.icd_version = 9 THEN l.icd10 ELSE d.icd_code END, 1, 3) AS root
  FROM diagnoses_icd d LEFT JOIN lookup l ON d.icd_version = 9 AND l.diagnosis_code = substr(d.icd_code, 1, 3)),
known AS (
  SELECT c.visit_id, r.root FROM cohort c JOIN roots r ON r.hadm_id = c.hadm_id WHERE r.root IS NOT NULL
  UNION
  SELECT c.visit_id, r.root FROM cohort c
  JOIN admissions b ON b.subject_id = c.subject_id AND b.admittime <= c.disch_ts AND b.dischtime <= c.disch_ts
  JOIN roots r ON r.hadm_id = b.hadm_id WHERE r.root IS NOT NULL),
products AS (
  SELECT DISTINCT lpad(split_part(productndc, '-', 1), CAST(greatest(5, length(split_part(productndc, '-', 1))) AS INTEGER), '0')
      || lpad(split_part(productndc, '-', 2), CAST(greatest(4, length(split_part(productndc, '-', 2))) AS INTEGER), '0') AS product,
    lower(nonproprietaryname) AS generic_name
  FROM ndc_map),
drugs AS (
  SELECT DISTINCT p.hadm_id, m.generic_name FROM prescriptions p
  JOIN products m ON m.product = substr(lpad(CAST(p.ndc AS VARCHAR), 11, '0'), 1, 9)
  WHERE p.ndc >= 0 AND length(CAST(p.ndc AS VARCHAR)) <= 11 AND m.generic_name <> '')
SELECT c.visit_id, c.age, c.gender, coalesce(c.ethnicity, 'UNK') AS ethnicity, coalesce(c.insurance, 'UNK') AS insurance,
  (SELECT count(*) FROM admissions b WHERE b.subject_id = c.subject_id
     AND b.admittime >= c.admit_ts - INTERVAL 180 DAY AND b.admittime < c.admit_ts) AS prior_visits,
  coalesce((SELECT list(root ORDER BY root) FROM known k WHERE k.visit_id = c.visit_id), []) AS comorbidities,
  coalesce((SELECT list(generic_name ORDER BY generic_name) FROM drugs d WHERE d.hadm_id = c.hadm_id), []) AS medications,
  c.label
FROM cohort c
