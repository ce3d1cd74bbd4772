-- Year-over-year change in curated recalls per normalized classification label.
WITH c AS (
  SELECT report_year, upper(trim(classification, ' ')) AS class_label, count(*) AS recall_count
  FROM curated_recalls GROUP BY 1, 2
)
SELECT a.report_year, a.class_label, a.recall_count, coalesce(b.recall_count, 0) AS prior_year_count,
       CASE WHEN coalesce(b.recall_count, 0) <> 0 THEN (a.recall_count - b.recall_count) / b.recall_count END AS growth
FROM c AS a
LEFT JOIN c AS b ON b.report_year = a.report_year - 1 AND b.class_label IS NOT DISTINCT FROM a.class_label
