-- Curated account status rows: day of DATE, status with U+0020 trimmed, repeats removed.
SELECT DISTINCT ACC_NO AS acc_no, CAST("DATE" AS DATE) AS eff_date, trim(STATUS, ' ') AS acc_status
FROM accounts
