-- Every non-NULL person id of the curated links, names and identifiers, compared exactly.
SELECT person_id FROM ({{curate_person_links}}) WHERE person_id IS NOT NULL
UNION
SELECT person_id FROM ({{curate_person_profile}}) WHERE person_id IS NOT NULL
UNION
SELECT person_id FROM ({{curate_person_iden}}) WHERE person_id IS NOT NULL
