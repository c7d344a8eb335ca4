-- Every source row in one outcome: rejected, repeated, unused or used.
WITH s AS (
  SELECT * FROM ({{curate_accounts}}) WHERE acc_no IS NOT NULL AND eff_date IS NOT NULL),
t AS (
  SELECT * FROM ({{curate_account_details}}) WHERE acc_no IS NOT NULL AND eff_date IS NOT NULL),
l AS (
  SELECT * FROM ({{curate_person_links}}) WHERE acc_no IS NOT NULL AND person_id IS NOT NULL),
n AS (
  SELECT * FROM ({{curate_person_profile}}) WHERE person_id IS NOT NULL AND eff_date IS NOT NULL),
i AS (
  SELECT * FROM ({{curate_person_iden}}) WHERE person_id IS NOT NULL AND eff_date IS NOT NULL),
counts AS (
  SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts) AS source_rows, (SELECT count(*) FROM s) AS distinct_rows,
    (SELECT count(*) FROM s WHERE EXISTS (SELECT 1 FROM t WHERE t.acc_no = s.acc_no AND t.eff_date = s.eff_date)) AS used_rows
  UNION ALL SELECT 'account_details', (SELECT count(*) FROM account_details), (SELECT count(*) FROM t),
    (SELECT count(*) FROM t WHERE EXISTS (SELECT 1 FROM s WHERE t.acc_no = s.acc_no AND t.eff_date = s.eff_date))
  UNION ALL SELECT 'person', (SELECT count(*) FROM person), (SELECT count(*) FROM l),
    (SELECT count(*) FROM l WHERE person_id IN (SELECT person_id FROM ({{dim_person_build}}))
       AND acc_no IN (SELECT acc_no FROM ({{dim_account_build}})))
  UNION ALL SELECT 'person_profile', (SELECT count(*) FROM person_profile), (SELECT count(*) FROM n), (SELECT count(*) FROM n)
  UNION ALL SELECT 'person_iden', (SELECT count(*) FROM person_iden), (SELECT count(*) FROM i),
    (SELECT count(*) FROM ({{dim_person_iden_build}}))),
rejected AS (SELECT source, count(*) AS rejected_rows FROM ({{curate_rejects}}) GROUP BY source)
SELECT table_name, source_rows, coalesce(rejected_rows, 0) AS rejected_rows,
       source_rows - coalesce(rejected_rows, 0) - distinct_rows AS repeated_rows,
       distinct_rows - used_rows AS unused_rows, used_rows
FROM counts LEFT JOIN rejected ON source = table_name
