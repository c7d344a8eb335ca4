-- Accounts and holders by account type at each month end of 2020-01 .. 2026-06, with totals.
WITH months AS (
  SELECT last_day(CAST(d AS DATE)) AS snapshot_date
  FROM range(DATE '2020-01-01', DATE '2026-06-30', INTERVAL 1 MONTH) r(d)),
held AS (
  SELECT m.snapshot_date, h.* FROM ({{person_account_history}}) h
  JOIN months m ON m.snapshot_date BETWEEN h.valid_from AND h.valid_to)
SELECT snapshot_date, grouping(acc_type) = 1 AS is_total, acc_type,
       count(DISTINCT acc_no) AS n_accounts,
       count(DISTINCT acc_no) FILTER (status_flag = 1) AS n_active,
       count(DISTINCT person_id) AS n_persons
FROM held GROUP BY GROUPING SETS ((snapshot_date, acc_type), (snapshot_date))
