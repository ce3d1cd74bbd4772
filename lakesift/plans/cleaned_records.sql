-- Raw feed records flattened and cleaned into the curated columns, one row per record,
-- plus the landing time of the file that carried each record.
SELECT *, CAST(year(report_date) AS INTEGER) AS report_year, CAST(month(report_date) AS INTEGER) AS report_month
FROM (
SELECT
  CASE WHEN trim(event_id, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(event_id, ' ') END AS event_id,
  CASE WHEN trim(recall_number, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(recall_number, ' ') END AS recall_number,
  CASE WHEN trim(status, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(status, ' ') END AS status,
  CASE WHEN trim(classification, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(classification, ' ') END AS classification,
  CASE WHEN trim(product_type, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(product_type, ' ') END AS product_type,
  CASE WHEN trim(recalling_firm, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(recalling_firm, ' ') END AS recalling_firm,
  CASE WHEN trim(city, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(city, ' ') END AS city,
  CASE WHEN trim(state, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(state, ' ') END AS state,
  CASE WHEN trim(country, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(country, ' ') END AS country,
  CASE WHEN trim(distribution_pattern, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(distribution_pattern, ' ') END AS distribution_pattern,
  CASE WHEN trim(reason_for_recall, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(reason_for_recall, ' ') END AS reason_for_recall,
  CASE WHEN trim(product_description, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(product_description, ' ') END AS product_description,
  CASE WHEN regexp_full_match(trim(report_date, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date, ' '), '%Y%m%d') AS DATE) END AS report_date,
  CASE WHEN regexp_full_match(trim(recall_initiation_date, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(recall_initiation_date, ' '), '%Y%m%d') AS DATE) END AS recall_initiation_date,
  CASE WHEN regexp_full_match(trim(center_classification_date, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(center_classification_date, ' '), '%Y%m%d') AS DATE) END AS center_classification_date,
  CASE WHEN regexp_full_match(trim(termination_date, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(termination_date, ' '), '%Y%m%d') AS DATE) END AS termination_date,
  CASE WHEN len(product_ids.brand_name) > 0 THEN coalesce(array_to_string(product_ids.brand_name, '|'), '') END AS brand_name,
  CASE WHEN len(product_ids.generic_name) > 0 THEN coalesce(array_to_string(product_ids.generic_name, '|'), '') END AS generic_name,
  CASE WHEN len(product_ids.manufacturer_name) > 0 THEN coalesce(array_to_string(product_ids.manufacturer_name, '|'), '') END AS manufacturer_name,
  CASE WHEN len(product_ids.product_ndc) > 0 THEN coalesce(array_to_string(product_ids.product_ndc, '|'), '') END AS product_ndc,
  CASE WHEN len(product_ids.route) > 0 THEN coalesce(array_to_string(product_ids.route, '|'), '') END AS route,
  CASE WHEN trim(source_file, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(source_file, ' ') END AS source_file,
  DATE '2024-01-01' AS ingest_date,
  file_modified_at
FROM recall_records
) AS c
