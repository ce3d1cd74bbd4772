-- Recall keys that differ only by letter case.
SELECT upper(event_id) AS folded_event_id, upper(recall_number) AS folded_recall_number,
       count(DISTINCT (event_id, recall_number)) AS variant_count, count(*) AS record_count
FROM {{cleaned_records}}
WHERE event_id IS NOT NULL AND recall_number IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT (event_id, recall_number)) > 1
