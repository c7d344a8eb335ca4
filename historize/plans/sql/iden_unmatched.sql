-- Curated identifiers that no person version covers, with the reason.
WITH p AS ({{dim_person_build}}), i AS ({{curate_person_iden}}),
first_start AS (SELECT person_id, min(start_date) AS first_date FROM p GROUP BY person_id)
SELECT i.person_id, i.eff_date, i.id_value, i.id_type,
       CASE WHEN f.first_date IS NULL THEN 'no_person' ELSE 'before_first_version' END AS reason
FROM i LEFT JOIN first_start f ON i.person_id = f.person_id
WHERE i.person_id IS NOT NULL AND i.eff_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.person_id = i.person_id
                  AND i.eff_date BETWEEN p.start_date AND p.end_date)
