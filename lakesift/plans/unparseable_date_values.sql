-- Raw date texts that are present but not valid compact dates.
SELECT column_name, raw_value, count(*) AS value_count FROM (
  SELECT 'report_date' AS column_name, trim(report_date, ' ') AS raw_value FROM recall_records
UNION ALL
  SELECT 'recall_initiation_date' AS column_name, trim(recall_initiation_date, ' ') AS raw_value FROM recall_records
UNION ALL
  SELECT 'center_classification_date' AS column_name, trim(center_classification_date, ' ') AS raw_value FROM recall_records
UNION ALL
  SELECT 'termination_date' AS column_name, trim(termination_date, ' ') AS raw_value FROM recall_records
) AS v
WHERE raw_value IS NOT NULL AND raw_value NOT IN ('', 'N/A', 'null', 'NULL')
  AND NOT (regexp_full_match(raw_value, '[0-9]{8}') AND try_strptime(raw_value, '%Y%m%d') IS NOT NULL)
GROUP BY column_name, raw_value
