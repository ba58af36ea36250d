-- Year of birth and first complete data year per patient.
SELECT subject_id, CAST(anchor_year - anchor_age AS INTEGER) AS yob,
       CAST(anchor_year + 2019 - TRY_CAST(NULLIF(regexp_extract(replace(anchor_year_group, ' ', ''), '-([0-9]+)', 1), '') AS INTEGER) AS INTEGER) AS min_valid_year
FROM patients
