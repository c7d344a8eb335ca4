-- Person versions valid on 2026-06-30.
SELECT person_id, person_sk, person_name, start_date, end_date FROM ({{dim_person_build}})
WHERE DATE '2026-06-30' BETWEEN start_date AND end_date
