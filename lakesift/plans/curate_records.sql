-- Every raw record cleaned into the 25 curated columns.
SELECT * EXCLUDE (file_modified_at) FROM {{cleaned_records}}
