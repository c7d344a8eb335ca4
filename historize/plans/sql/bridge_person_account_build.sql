-- Distinct pairs of current person and account versions behind the links.
WITH p AS ({{dim_person_build}}), a AS ({{dim_account_build}}), l AS ({{curate_person_links}})
SELECT DISTINCT p.person_sk, a.account_sk
FROM l JOIN p ON l.person_id = p.person_id AND p.is_current = 1
       JOIN a ON l.acc_no = a.acc_no AND a.is_current = 1
