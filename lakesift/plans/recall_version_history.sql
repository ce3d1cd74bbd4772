-- Each version of a key that was current, from its landing until the next current one landed: replayed landing by landing.
WITH versions AS (
  SELECT * EXCLUDE (validation_error), row_number() OVER (
    PARTITION BY event_id, recall_number
    ORDER BY report_date DESC, center_classification_date DESC NULLS LAST, source_file DESC NULLS LAST, status ASC NULLS LAST, classification ASC NULLS LAST, product_type ASC NULLS LAST, recalling_firm ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, distribution_pattern ASC NULLS LAST, reason_for_recall ASC NULLS LAST, product_description ASC NULLS LAST, recall_initiation_date ASC NULLS LAST, termination_date ASC NULLS LAST, brand_name ASC NULLS LAST, generic_name ASC NULLS LAST, manufacturer_name ASC NULLS LAST, product_ndc ASC NULLS LAST, route ASC NULLS LAST, file_modified_at ASC
  ) AS place
  FROM {{classified_records}}
  WHERE validation_error IS NULL OR validation_error = 'duplicate_event_recall'
),
moments AS (SELECT DISTINCT event_id, recall_number, file_modified_at AS moment FROM versions),
leaders AS (
  SELECT m.event_id, m.recall_number, m.moment, min(v.place) AS place
  FROM moments AS m JOIN versions AS v
    ON v.event_id = m.event_id AND v.recall_number = m.recall_number AND v.file_modified_at <= m.moment
  GROUP BY ALL
),
starts AS (
  SELECT event_id, recall_number, place, min(moment) AS valid_from FROM leaders GROUP BY ALL
)
SELECT v.* EXCLUDE (place, file_modified_at), s.valid_from,
  lead(s.valid_from) OVER (PARTITION BY s.event_id, s.recall_number ORDER BY s.valid_from) AS valid_to
FROM starts AS s JOIN versions AS v USING (event_id, recall_number, place)
