-- Curated recalls per normalized state code and report month.
SELECT upper(trim(state, ' ')) AS state, report_year, report_month, count(*) AS recall_count
FROM curated_recalls
WHERE upper(trim(state, ' ')) <> ''
GROUP BY 1, 2, 3
