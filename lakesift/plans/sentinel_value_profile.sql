-- How often each raw text and date field arrives null, blank or as a null sentinel.
SELECT column_name, kind, count(*) AS value_count FROM (
  SELECT 'event_id' AS column_name, CASE WHEN event_id IS NULL THEN 'null' WHEN trim(event_id, ' ') = '' THEN 'blank' ELSE trim(event_id, ' ') END AS kind FROM recall_records WHERE event_id IS NULL OR trim(event_id, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'recall_number' AS column_name, CASE WHEN recall_number IS NULL THEN 'null' WHEN trim(recall_number, ' ') = '' THEN 'blank' ELSE trim(recall_number, ' ') END AS kind FROM recall_records WHERE recall_number IS NULL OR trim(recall_number, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'status' AS column_name, CASE WHEN status IS NULL THEN 'null' WHEN trim(status, ' ') = '' THEN 'blank' ELSE trim(status, ' ') END AS kind FROM recall_records WHERE status IS NULL OR trim(status, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'classification' AS column_name, CASE WHEN classification IS NULL THEN 'null' WHEN trim(classification, ' ') = '' THEN 'blank' ELSE trim(classification, ' ') END AS kind FROM recall_records WHERE classification IS NULL OR trim(classification, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'product_type' AS column_name, CASE WHEN product_type IS NULL THEN 'null' WHEN trim(product_type, ' ') = '' THEN 'blank' ELSE trim(product_type, ' ') END AS kind FROM recall_records WHERE product_type IS NULL OR trim(product_type, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'recalling_firm' AS column_name, CASE WHEN recalling_firm IS NULL THEN 'null' WHEN trim(recalling_firm, ' ') = '' THEN 'blank' ELSE trim(recalling_firm, ' ') END AS kind FROM recall_records WHERE recalling_firm IS NULL OR trim(recalling_firm, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'city' AS column_name, CASE WHEN city IS NULL THEN 'null' WHEN trim(city, ' ') = '' THEN 'blank' ELSE trim(city, ' ') END AS kind FROM recall_records WHERE city IS NULL OR trim(city, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'state' AS column_name, CASE WHEN state IS NULL THEN 'null' WHEN trim(state, ' ') = '' THEN 'blank' ELSE trim(state, ' ') END AS kind FROM recall_records WHERE state IS NULL OR trim(state, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'country' AS column_name, CASE WHEN country IS NULL THEN 'null' WHEN trim(country, ' ') = '' THEN 'blank' ELSE trim(country, ' ') END AS kind FROM recall_records WHERE country IS NULL OR trim(country, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'distribution_pattern' AS column_name, CASE WHEN distribution_pattern IS NULL THEN 'null' WHEN trim(distribution_pattern, ' ') = '' THEN 'blank' ELSE trim(distribution_pattern, ' ') END AS kind FROM recall_records WHERE distribution_pattern IS NULL OR trim(distribution_pattern, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'reason_for_recall' AS column_name, CASE WHEN reason_for_recall IS NULL THEN 'null' WHEN trim(reason_for_recall, ' ') = '' THEN 'blank' ELSE trim(reason_for_recall, ' ') END AS kind FROM recall_records WHERE reason_for_recall IS NULL OR trim(reason_for_recall, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'product_description' AS column_name, CASE WHEN product_description IS NULL THEN 'null' WHEN trim(product_description, ' ') = '' THEN 'blank' ELSE trim(product_description, ' ') END AS kind FROM recall_records WHERE product_description IS NULL OR trim(product_description, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'report_date' AS column_name, CASE WHEN report_date IS NULL THEN 'null' WHEN trim(report_date, ' ') = '' THEN 'blank' ELSE trim(report_date, ' ') END AS kind FROM recall_records WHERE report_date IS NULL OR trim(report_date, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'recall_initiation_date' AS column_name, CASE WHEN recall_initiation_date IS NULL THEN 'null' WHEN trim(recall_initiation_date, ' ') = '' THEN 'blank' ELSE trim(recall_initiation_date, ' ') END AS kind FROM recall_records WHERE recall_initiation_date IS NULL OR trim(recall_initiation_date, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'center_classification_date' AS column_name, CASE WHEN center_classification_date IS NULL THEN 'null' WHEN trim(center_classification_date, ' ') = '' THEN 'blank' ELSE trim(center_classification_date, ' ') END AS kind FROM recall_records WHERE center_classification_date IS NULL OR trim(center_classification_date, ' ') IN ('', 'N/A', 'null', 'NULL')
UNION ALL
  SELECT 'termination_date' AS column_name, CASE WHEN termination_date IS NULL THEN 'null' WHEN trim(termination_date, ' ') = '' THEN 'blank' ELSE trim(termination_date, ' ') END AS kind FROM recall_records WHERE termination_date IS NULL OR trim(termination_date, ' ') IN ('', 'N/A', 'null', 'NULL')
) AS k GROUP BY column_name, kind
