-- Per UTC landing day: files, records, rule failures, duplicates and reject share.
SELECT landing_date, file_count, record_count, rejected_count, duplicate_count,
       rejected_count / record_count AS reject_share
FROM (
  SELECT CAST(file_modified_at AS DATE) AS landing_date,
         count(DISTINCT source_file) AS file_count, count(*) AS record_count,
         count(*) FILTER (WHERE validation_error IN ('missing_event_id', 'missing_recall_number', 'invalid_report_date')) AS rejected_count,
         count(*) FILTER (WHERE validation_error = 'duplicate_event_recall') AS duplicate_count
  FROM {{classified_records}}
  GROUP BY 1
) AS d
