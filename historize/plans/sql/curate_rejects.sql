-- Source rows with a NULL business key or NULL DATE, repeats kept.
SELECT 'accounts' AS source, ACC_NO AS acc_no, CAST(NULL AS VARCHAR) AS person_id, STATUS AS value,
       "DATE" AS eff_ts, LOAD_TS AS load_ts, CASE WHEN ACC_NO IS NULL THEN 'null_key' ELSE 'null_date' END AS reason
FROM accounts WHERE ACC_NO IS NULL OR "DATE" IS NULL
UNION ALL
SELECT 'account_details', ACC_NO, NULL, "TYPE", "DATE", LOAD_TS,
       CASE WHEN ACC_NO IS NULL THEN 'null_key' ELSE 'null_date' END
FROM account_details WHERE ACC_NO IS NULL OR "DATE" IS NULL
UNION ALL
SELECT 'person', ACC_NO, PERSON, NULL, NULL, LOAD_TS, 'null_key'
FROM person WHERE ACC_NO IS NULL OR PERSON IS NULL
UNION ALL
SELECT 'person_profile', NULL, PERSON, NAME, "DATE", LOAD_TS,
       CASE WHEN PERSON IS NULL THEN 'null_key' ELSE 'null_date' END
FROM person_profile WHERE PERSON IS NULL OR "DATE" IS NULL
UNION ALL
SELECT 'person_iden', NULL, PERSON, ID, "DATE", LOAD_TS,
       CASE WHEN PERSON IS NULL THEN 'null_key' ELSE 'null_date' END
FROM person_iden WHERE PERSON IS NULL OR "DATE" IS NULL
