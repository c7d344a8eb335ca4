-- Name versions numbered by person and start, open end as NULL, boolean current flag.
SELECT person_sk AS profile_id, person_id, person_name AS name, start_date,
       CASE WHEN end_date = DATE '9999-12-31' THEN NULL ELSE end_date END AS end_date,
       is_current = 1 AS is_current
FROM ({{dim_person_build}})
