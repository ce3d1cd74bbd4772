-- Every cleaned record with its validation outcome.
SELECT * EXCLUDE (file_modified_at) FROM {{classified_records}}
