-- The ten firms with the most curated recalls.
SELECT recalling_firm, count(*) AS recall_count
FROM curated_recalls
WHERE recalling_firm IS NOT NULL
GROUP BY recalling_firm
ORDER BY recall_count DESC, recalling_firm
LIMIT 10
