-- Identifiers under each person's current version.
WITH p AS ({{dim_person_build}}), i AS ({{dim_person_iden_build}})
SELECT p.person_id, p.person_name, i.id_type, i.id_value, i.start_date
FROM i JOIN p ON i.person_sk = p.person_sk AND p.is_current = 1
