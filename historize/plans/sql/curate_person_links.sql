-- Curated links exactly as landed, repeats removed.
SELECT DISTINCT PERSON AS person_id, ACC_NO AS acc_no FROM person
