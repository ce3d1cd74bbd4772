-- Rows a merge of the record batch inserts, deletes or updates in the curated table.
WITH b AS (SELECT DISTINCT * FROM curated_recalls),
a AS (SELECT DISTINCT * FROM {{merged_curated}})
SELECT coalesce(a.event_id, b.event_id) AS event_id, coalesce(a.recall_number, b.recall_number) AS recall_number, coalesce(a.report_year, b.report_year) AS report_year, coalesce(a.report_month, b.report_month) AS report_month,
  CASE WHEN b.event_id IS NULL THEN 'inserted' WHEN a.event_id IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM b FULL OUTER JOIN a ON b.event_id = a.event_id AND b.recall_number = a.recall_number AND b.report_year = a.report_year AND b.report_month = a.report_month
WHERE b.event_id IS NULL OR a.event_id IS NULL OR NOT (b.event_id IS NOT DISTINCT FROM a.event_id AND b.recall_number IS NOT DISTINCT FROM a.recall_number AND b.status IS NOT DISTINCT FROM a.status AND b.classification IS NOT DISTINCT FROM a.classification AND b.product_type IS NOT DISTINCT FROM a.product_type AND b.recalling_firm IS NOT DISTINCT FROM a.recalling_firm AND b.city IS NOT DISTINCT FROM a.city AND b.state IS NOT DISTINCT FROM a.state AND b.country IS NOT DISTINCT FROM a.country AND b.distribution_pattern IS NOT DISTINCT FROM a.distribution_pattern AND b.reason_for_recall IS NOT DISTINCT FROM a.reason_for_recall AND b.product_description IS NOT DISTINCT FROM a.product_description AND b.report_date IS NOT DISTINCT FROM a.report_date AND b.recall_initiation_date IS NOT DISTINCT FROM a.recall_initiation_date AND b.center_classification_date IS NOT DISTINCT FROM a.center_classification_date AND b.termination_date IS NOT DISTINCT FROM a.termination_date AND b.brand_name IS NOT DISTINCT FROM a.brand_name AND b.generic_name IS NOT DISTINCT FROM a.generic_name AND b.manufacturer_name IS NOT DISTINCT FROM a.manufacturer_name AND b.product_ndc IS NOT DISTINCT FROM a.product_ndc AND b.route IS NOT DISTINCT FROM a.route AND b.source_file IS NOT DISTINCT FROM a.source_file AND b.ingest_date IS NOT DISTINCT FROM a.ingest_date AND b.report_year IS NOT DISTINCT FROM a.report_year AND b.report_month IS NOT DISTINCT FROM a.report_month)
