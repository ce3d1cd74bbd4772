-- Cleaned records with their validation outcome: the first failing rule, or
-- duplicate_event_recall for every version but the newest of a key, or null when valid.
SELECT * EXCLUDE (rule_error, version_rank),
  CASE WHEN rule_error IS NOT NULL THEN rule_error
       WHEN version_rank > 1 THEN 'duplicate_event_recall' END AS validation_error
FROM (
  SELECT *,
    CASE WHEN rule_error IS NULL THEN row_number() OVER (
      PARTITION BY event_id, recall_number, rule_error IS NULL
      ORDER BY report_date DESC NULLS LAST, center_classification_date DESC NULLS LAST, source_file DESC NULLS LAST, status ASC NULLS LAST, classification ASC NULLS LAST, product_type ASC NULLS LAST, recalling_firm ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, distribution_pattern ASC NULLS LAST, reason_for_recall ASC NULLS LAST, product_description ASC NULLS LAST, recall_initiation_date ASC NULLS LAST, termination_date ASC NULLS LAST, brand_name ASC NULLS LAST, generic_name ASC NULLS LAST, manufacturer_name ASC NULLS LAST, product_ndc ASC NULLS LAST, route ASC NULLS LAST, ingest_date ASC NULLS LAST, report_year ASC NULLS LAST, report_month ASC NULLS LAST) END AS version_rank
  FROM (
    SELECT *,
      CASE WHEN event_id IS NULL THEN 'missing_event_id'
           WHEN recall_number IS NULL THEN 'missing_recall_number'
           WHEN report_date IS NULL THEN 'invalid_report_date' END AS rule_error
    FROM {{cleaned_records}}
  ) AS v
) AS r
