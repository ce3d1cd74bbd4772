-- Cleaned records with the first failing rule.
SELECT event_id, recall_number, status, classification, product_type, recalling_firm, city, state, country, distribution_pattern, reason_for_recall, product_description, report_date, recall_initiation_date, center_classification_date, termination_date, brand_name, generic_name, manufacturer_name, product_ndc, route, source_file, ingest_date, report_year, report_month,
  CASE WHEN event_id IS NULL THEN 'missing_event_id'
       WHEN recall_number IS NULL THEN 'missing_recall_number'
       WHEN report_date IS NULL THEN 'invalid_report_date' END AS validation_error
FROM {{cleaned_records}}
