-- Curated recalls whose reason mentions 'sterility', ignoring case.
SELECT event_id, recall_number, report_date, classification
FROM curated_recalls
WHERE contains(lower(reason_for_recall), 'sterility')
