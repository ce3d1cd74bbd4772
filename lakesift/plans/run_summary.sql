-- Raw, valid and invalid record counts of the whole record table as one batch.
SELECT count(*) AS raw_record_count,
       count(*) FILTER (WHERE validation_error IS NULL) AS valid_record_count,
       count(*) FILTER (WHERE validation_error IS NOT NULL) AS invalid_record_count
FROM {{classified_records}}
