-- Recalls open on 2025-06-30 per classification, with the oldest initiation date.
SELECT classification, count(*) AS open_count, min(recall_initiation_date) AS oldest_initiation
FROM curated_recalls
WHERE recall_initiation_date IS NOT NULL AND recall_initiation_date <= DATE '2025-06-30'
  AND report_date <= DATE '2025-06-30'
  AND (termination_date IS NULL OR termination_date > DATE '2025-06-30')
GROUP BY classification
