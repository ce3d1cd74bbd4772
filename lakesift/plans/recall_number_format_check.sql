-- Recall numbers that do not follow the letter-digits-year pattern.
SELECT trim(recall_number, ' ') AS recall_number, count(*) AS record_count
FROM recall_records
WHERE trim(recall_number, ' ') <> ''
  AND NOT regexp_full_match(trim(recall_number, ' '), '[A-Z]-[0-9]{4,}-[0-9]{4}')
GROUP BY 1
