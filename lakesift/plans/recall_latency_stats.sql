-- Days from recall initiation to report per classification: count, mean, lower median, min, max.
WITH d AS (
  SELECT classification, date_diff('day', recall_initiation_date, report_date) AS days
  FROM curated_recalls WHERE report_date IS NOT NULL AND recall_initiation_date IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY classification ORDER BY days) AS pos,
         count(*) OVER (PARTITION BY classification) AS n
  FROM d
)
SELECT classification, count(*) AS row_count, avg(days) AS mean_days,
       CAST(min(days) FILTER (WHERE pos = ceil(n / 2.0)) AS INTEGER) AS median_days,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days
FROM r GROUP BY classification
