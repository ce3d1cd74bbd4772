-- Status changes between consecutive versions (oldest first) of each key's rule-passing rows.
SELECT from_status, to_status, count(*) AS transition_count FROM (
  SELECT lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS pos
  FROM {{classified_records}}
  WHERE validation_error IS NULL OR validation_error = 'duplicate_event_recall'
  WINDOW w AS (PARTITION BY event_id, recall_number ORDER BY report_date ASC NULLS FIRST, center_classification_date ASC NULLS FIRST, source_file ASC NULLS FIRST, status DESC NULLS FIRST, classification DESC NULLS FIRST, product_type DESC NULLS FIRST, recalling_firm DESC NULLS FIRST, city DESC NULLS FIRST, state DESC NULLS FIRST, country DESC NULLS FIRST, distribution_pattern DESC NULLS FIRST, reason_for_recall DESC NULLS FIRST, product_description DESC NULLS FIRST, recall_initiation_date DESC NULLS FIRST, termination_date DESC NULLS FIRST, brand_name DESC NULLS FIRST, generic_name DESC NULLS FIRST, manufacturer_name DESC NULLS FIRST, product_ndc DESC NULLS FIRST, route DESC NULLS FIRST, ingest_date DESC NULLS FIRST, report_year DESC NULLS FIRST, report_month DESC NULLS FIRST)
) AS p
WHERE pos > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
