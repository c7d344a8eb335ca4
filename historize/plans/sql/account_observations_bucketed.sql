-- Every same-day combination of curated status and type rows.
WITH s AS ({{curate_accounts}}), t AS ({{curate_account_details}})
SELECT s.acc_no, s.eff_date, s.acc_status, t.acc_type
FROM s JOIN t ON s.acc_no = t.acc_no AND s.eff_date = t.eff_date
