-- Curated account type rows: day of DATE, type with U+0020 trimmed, repeats removed.
SELECT DISTINCT ACC_NO AS acc_no, CAST("DATE" AS DATE) AS eff_date, trim("TYPE", ' ') AS acc_type
FROM account_details
