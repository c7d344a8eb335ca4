-- Curated identifiers: annotation stripped, type from the raw value, NID > PASSPORT > OTHER per triple.
WITH typed AS (
  SELECT PERSON AS person_id, CAST("DATE" AS DATE) AS eff_date,
         regexp_replace(ID, '[ \t]*\(.*\)', '', 's') AS id_value,
         CASE WHEN upper(ID) LIKE '%NID%' THEN 0 WHEN upper(ID) LIKE '%PASS%' THEN 1 ELSE 2 END AS r
  FROM person_iden)
SELECT person_id, eff_date, id_value,
       CASE min(r) WHEN 0 THEN 'NID' WHEN 1 THEN 'PASSPORT' ELSE 'OTHER' END AS id_type
FROM typed GROUP BY person_id, eff_date, id_value
