-- The twenty most recently reported curated recalls with the first 200 characters of the reason.
SELECT report_date, classification, recalling_firm, state, recall_number,
       left(reason_for_recall, 200) AS reason_for_recall_short
FROM curated_recalls
ORDER BY report_date DESC NULLS LAST, recall_number DESC NULLS LAST, event_id DESC NULLS LAST
LIMIT 20
