-- Status and type changes per account: the day the new version starts, the attribute, and its old and new value.
WITH d AS ({{dim_account_build}}),
p AS (
  SELECT acc_no, account_sk, start_date, acc_status, acc_type,
         lag(start_date) OVER w AS pd, lag(acc_status) OVER w AS ps, lag(acc_type) OVER w AS pt
  FROM d WINDOW w AS (PARTITION BY acc_no ORDER BY start_date))
SELECT acc_no, account_sk, start_date AS change_date, 'acc_status' AS changed_field,
       ps AS old_value, acc_status AS new_value
FROM p WHERE pd IS NOT NULL AND ps IS DISTINCT FROM acc_status
UNION ALL
SELECT acc_no, account_sk, start_date, 'acc_type', pt, acc_type
FROM p WHERE pd IS NOT NULL AND pt IS DISTINCT FROM acc_type
