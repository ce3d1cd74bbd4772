-- The newest version of every key among rule-passing records.
SELECT event_id, recall_number, status, classification, product_type, recalling_firm, city, state, country, distribution_pattern, reason_for_recall, product_description, report_date, recall_initiation_date, center_classification_date, termination_date, brand_name, generic_name, manufacturer_name, product_ndc, route, source_file, ingest_date, report_year, report_month FROM {{classified_records}} WHERE validation_error IS NULL
