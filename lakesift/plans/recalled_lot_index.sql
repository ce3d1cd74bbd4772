-- Lot numbers named in any rule-passing version of a recall, with the recall's current state.
WITH lots AS (
  SELECT DISTINCT trim(event_id, ' ') AS event_id, trim(recall_number, ' ') AS recall_number,
    unnest(regexp_extract_all(code_info, 'Lot #([A-Za-z0-9-]+)', 1)) AS lot_number
  FROM recall_records
  WHERE regexp_full_match(trim(report_date, ' '), '[0-9]{8}') AND try_strptime(trim(report_date, ' '), '%Y%m%d') IS NOT NULL
)
SELECT lot_number, event_id, recall_number, classification, recalling_firm, report_date, termination_date
FROM lots JOIN {{classified_records}} USING (event_id, recall_number)
WHERE validation_error IS NULL
