-- Type 2 person dimension rebuilt from all name rows.
WITH cur AS (
  SELECT DISTINCT PERSON AS person_id, CAST("DATE" AS DATE) AS eff_date, trim(NAME, ' ') AS person_name
  FROM person_profile),
day AS (
  SELECT person_id, eff_date, max(person_name) AS person_name
  FROM cur WHERE person_id IS NOT NULL AND eff_date IS NOT NULL GROUP BY person_id, eff_date),
flagged AS (
  SELECT *, lag(eff_date) OVER w AS prev_date, lag(person_name) OVER w AS prev_name
  FROM day WINDOW w AS (PARTITION BY person_id ORDER BY eff_date)),
kept AS (
  SELECT person_id, person_name, eff_date FROM flagged
  WHERE prev_date IS NULL OR prev_name IS DISTINCT FROM person_name),
ver AS (
  SELECT person_id, person_name, eff_date AS start_date,
         coalesce(lead(eff_date) OVER w - 1, DATE '9999-12-31') AS end_date,
         CASE WHEN lead(eff_date) OVER w IS NULL THEN 1 ELSE 0 END AS is_current
  FROM kept WINDOW w AS (PARTITION BY person_id ORDER BY eff_date))
SELECT CAST(row_number() OVER (ORDER BY person_id, start_date) AS BIGINT) AS person_sk,
       person_id, person_name, start_date, end_date, CAST(is_current AS INTEGER) AS is_current
FROM ver
