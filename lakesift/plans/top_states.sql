-- The fifteen states with the most curated recalls.
SELECT state, count(*) AS recall_count
FROM curated_recalls
WHERE state IS NOT NULL
GROUP BY state
ORDER BY recall_count DESC, state
LIMIT 15
