-- Diagnoses with ICD-9 codes converted through their 3-character root (first map line wins).
WITH icd AS (SELECT *, row_number() OVER () - 1 AS map_ord FROM icd_map),
lookup AS (SELECT diagnosis_code, arg_min_null(icd10cm, map_ord) AS icd10 FROM icd GROUP BY diagnosis_code),
conv AS (
  SELECT d.subject_id, d.hadm_id, d.icd_code, d.icd_version,
         CASE WHEN d.icd_version = 9 THEN l.icd10 ELSE d.icd_code END AS converted
  FROM diagnoses_icd d LEFT JOIN lookup l ON d.icd_version = 9 AND l.diagnosis_code = substr(d.icd_code, 1, 3))
SELECT *, substr(converted, 1, 3) AS root FROM conv
