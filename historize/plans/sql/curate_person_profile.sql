-- Curated name rows: day of DATE, name with U+0020 trimmed, repeats removed.
SELECT DISTINCT PERSON AS person_id, CAST("DATE" AS DATE) AS eff_date, trim(NAME, ' ') AS person_name
FROM person_profile
