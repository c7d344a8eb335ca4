-- Every non-NULL account number of the curated links, status and type rows.
SELECT acc_no AS account_id FROM ({{curate_person_links}}) WHERE acc_no IS NOT NULL
UNION
SELECT acc_no FROM ({{curate_accounts}}) WHERE acc_no IS NOT NULL
UNION
SELECT acc_no FROM ({{curate_account_details}}) WHERE acc_no IS NOT NULL
