-- Every curated status row paired with every curated type row of the same account and day.
WITH p AS (
  SELECT s.acc_no AS account_id, s.eff_date AS record_date, d.acc_type AS account_type, s.acc_status AS status
  FROM ({{curate_accounts}}) s JOIN ({{curate_account_details}}) d
    ON s.acc_no = d.acc_no AND s.eff_date = d.eff_date)
SELECT CAST(row_number() OVER (ORDER BY account_id NULLS FIRST, record_date NULLS FIRST,
                                      account_type NULLS FIRST, status NULLS FIRST) AS BIGINT) AS details_id,
       account_id, record_date, account_type, status
FROM p
