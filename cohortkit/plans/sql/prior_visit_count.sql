-- Admissions of the same patient begun in [admit - 180 days, admit).
SELECT a.hadm_id, a.subject_id,
       (SELECT count(*) FROM admissions b WHERE b.subject_id = a.subject_id AND b.admittime IS NOT NULL
          AND b.admittime >= a.admittime - INTERVAL 180 DAY AND b.admittime < a.admittime) AS prior_visits
FROM admissions a WHERE a.admittime IS NOT NULL
