-- Identifiers tied to the person version valid on their day.
WITH p AS ({{dim_person_build}}),
i AS ({{curate_person_iden}}),
tied AS (
  SELECT p.person_sk, i.id_value, i.id_type, i.eff_date AS start_date
  FROM i JOIN p ON i.person_id = p.person_id AND i.eff_date BETWEEN p.start_date AND p.end_date)
SELECT CAST(row_number() OVER (ORDER BY person_sk, start_date, id_value NULLS FIRST) AS BIGINT) AS iden_sk,
       person_sk, id_value, id_type, start_date
FROM tied
