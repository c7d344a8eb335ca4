-- Account versions valid on 2026-06-30.
SELECT acc_no, account_sk, acc_status, acc_type, start_date, end_date,
       CASE WHEN upper(acc_status) = 'ACTIVE' THEN 1 ELSE 0 END AS status_flag
FROM ({{dim_account_build}}) WHERE DATE '2026-06-30' BETWEEN start_date AND end_date
