-- Curated recalls per classification, null class kept, largest first.
SELECT classification, count(*) AS recall_count
FROM curated_recalls
GROUP BY classification
ORDER BY recall_count DESC, classification ASC NULLS LAST
