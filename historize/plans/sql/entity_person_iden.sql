-- Each (person, identifier value) from its earliest dated curated row.
WITH c AS (
  SELECT * FROM ({{curate_person_iden}})
  WHERE person_id IS NOT NULL AND id_value IS NOT NULL AND eff_date IS NOT NULL),
firsts AS (
  SELECT person_id, id_value, min(eff_date) AS start_date FROM c GROUP BY person_id, id_value)
SELECT CAST(row_number() OVER (ORDER BY f.person_id, f.id_value) AS BIGINT) AS iden_id,
       f.person_id, f.id_value, c.id_type, f.start_date
FROM firsts f JOIN c ON c.person_id = f.person_id AND c.id_value = f.id_value AND c.eff_date = f.start_date
