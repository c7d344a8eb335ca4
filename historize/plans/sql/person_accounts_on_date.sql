-- Who holds which account on 2026-06-30, by business keys.
WITH p AS ({{dim_person_build}}), a AS ({{dim_account_build}}), b AS ({{bridge_person_account_build}})
SELECT p.person_id, a.acc_no, p.person_name, a.acc_status, a.acc_type,
       CASE WHEN upper(a.acc_status) = 'ACTIVE' THEN 1 ELSE 0 END AS status_flag
FROM b JOIN p ON b.person_sk = p.person_sk JOIN a ON b.account_sk = a.account_sk
WHERE DATE '2026-06-30' BETWEEN p.start_date AND p.end_date
  AND DATE '2026-06-30' BETWEEN a.start_date AND a.end_date
