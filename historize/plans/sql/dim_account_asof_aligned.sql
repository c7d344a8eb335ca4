-- Account history opened by a status or type change on any day, other side carried forward.
WITH s AS (SELECT acc_no, eff_date, max(acc_status) AS acc_status, TRUE AS hs FROM ({{curate_accounts}})
           WHERE acc_no IS NOT NULL AND eff_date IS NOT NULL GROUP BY acc_no, eff_date),
t AS (SELECT acc_no, eff_date, max(acc_type) AS acc_type, TRUE AS ht FROM ({{curate_account_details}})
      WHERE acc_no IS NOT NULL AND eff_date IS NOT NULL GROUP BY acc_no, eff_date),
days AS (SELECT coalesce(s.acc_no, t.acc_no) AS acc_no, coalesce(s.eff_date, t.eff_date) AS eff_date,
                s.acc_status, s.hs, t.acc_type, t.ht
         FROM s FULL JOIN t ON s.acc_no = t.acc_no AND s.eff_date = t.eff_date),
grp AS (SELECT *, count(hs) OVER w AS gs, count(ht) OVER w AS gt
        FROM days WINDOW w AS (PARTITION BY acc_no ORDER BY eff_date ROWS UNBOUNDED PRECEDING)),
carried AS (SELECT acc_no, eff_date,
                   first_value(acc_status) OVER (PARTITION BY acc_no, gs ORDER BY eff_date) AS acc_status,
                   first_value(acc_type) OVER (PARTITION BY acc_no, gt ORDER BY eff_date) AS acc_type
            FROM grp),
flagged AS (
  SELECT *, lag(eff_date) OVER w AS prev_date, lag(acc_status) OVER w AS ps, lag(acc_type) OVER w AS pt
  FROM carried WINDOW w AS (PARTITION BY acc_no ORDER BY eff_date)),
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
