-- Periods that one person version and one account version of a link share.
WITH links AS (SELECT DISTINCT PERSON AS person_id, ACC_NO AS acc_no FROM person),
p AS (SELECT * FROM ({{dim_person_build}})),
a AS (SELECT * FROM ({{dim_account_build}}))
SELECT links.person_id, links.acc_no,
       greatest(p.start_date, a.start_date) AS valid_from, least(p.end_date, a.end_date) AS valid_to,
       p.person_name, a.acc_status, a.acc_type,
       CAST(CASE WHEN upper(a.acc_status) = 'ACTIVE' THEN 1 ELSE 0 END AS INTEGER) AS status_flag
FROM links JOIN p ON p.person_id = links.person_id JOIN a ON a.acc_no = links.acc_no
WHERE greatest(p.start_date, a.start_date) <= least(p.end_date, a.end_date)
