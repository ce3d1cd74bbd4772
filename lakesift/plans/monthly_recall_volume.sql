-- Curated recalls per report year and month, newest first.
SELECT report_year, report_month, count(*) AS recall_count
FROM curated_recalls
GROUP BY report_year, report_month
ORDER BY report_year DESC, report_month DESC
