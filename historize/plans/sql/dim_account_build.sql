-- Type 2 account dimension over same-day status and type pairs.
WITH s AS (
  SELECT DISTINCT ACC_NO AS acc_no, CAST("DATE" AS DATE) AS eff_date, trim(STATUS, ' ') AS acc_status FROM accounts),
t AS (
  SELECT DISTINCT ACC_NO AS acc_no, CAST("DATE" AS DATE) AS eff_date, trim("TYPE", ' ') AS acc_type FROM account_details),
pairs AS (
  SELECT s.acc_no, s.eff_date, s.acc_status, t.acc_type FROM s JOIN t USING (acc_no, eff_date)
  WHERE s.acc_no IS NOT NULL AND s.eff_date IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY acc_no, eff_date
             ORDER BY acc_status DESC NULLS LAST, acc_type DESC NULLS LAST) AS rn FROM pairs),
day AS (SELECT acc_no, eff_date, acc_status, acc_type FROM ranked WHERE rn = 1),
flagged AS (
  SELECT *, lag(eff_date) OVER w AS prev_date, lag(acc_status) OVER w AS ps, lag(acc_type) OVER w AS pt
  FROM day WINDOW w AS (PARTITION BY acc_no ORDER BY eff_date)),
kept AS (
  SELECT acc_no, acc_status, acc_type, eff_date FROM flagged
  WHERE prev_date IS NULL OR ps IS DISTINCT FROM acc_status OR pt IS DISTINCT FROM acc_type),
ver AS (
  SELECT acc_no, acc_status, acc_type, eff_date AS start_date,
         coalesce(lead(eff_date) OVER w - 1, DATE '9999-12-31') AS end_date,
         CASE WHEN lead(eff_date) OVER w IS NULL THEN 1 ELSE 0 END AS is_current
  FROM kept WINDOW w AS (PARTITION BY acc_no ORDER BY eff_date))
SELECT CAST(row_number() OVER (ORDER BY acc_no, start_date) AS BIGINT) AS account_sk,
       acc_no, acc_status, acc_type, start_date, end_date, CAST(is_current AS INTEGER) AS is_current
FROM ver
