-- Per raw file: records, valid rows and each rejection reason.
SELECT source_file, min(file_modified_at) AS landed_at, count(*) AS record_count,
       count(*) FILTER (WHERE validation_error IS NULL) AS valid_count,
       count(*) FILTER (WHERE validation_error = 'missing_event_id') AS missing_event_id_count,
       count(*) FILTER (WHERE validation_error = 'missing_recall_number') AS missing_recall_number_count,
       count(*) FILTER (WHERE validation_error = 'invalid_report_date') AS invalid_report_date_count,
       count(*) FILTER (WHERE validation_error = 'duplicate_event_recall') AS duplicate_count
FROM {{classified_records}}
GROUP BY source_file
