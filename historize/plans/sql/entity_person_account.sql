-- Distinct person-account links with both sides known.
SELECT DISTINCT person_id, acc_no AS account_id FROM ({{curate_person_links}})
WHERE person_id IS NOT NULL AND acc_no IS NOT NULL
