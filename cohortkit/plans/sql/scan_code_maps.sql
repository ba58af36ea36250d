-- Both code maps, one row per line with its file position and lower-cased name.
SELECT 'icd' AS map, row_number() OVER () - 1 AS map_ord, diagnosis_code AS code,
       coalesce(lower(diagnosis_description), '') AS name, icd10cm AS target FROM icd_map
UNION ALL
SELECT 'ndc' AS map, row_number() OVER () - 1 AS map_ord, productndc AS code,
       coalesce(lower(nonproprietaryname), '') AS name, pharm_classes AS target FROM ndc_map
