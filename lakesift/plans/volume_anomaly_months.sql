-- Months whose count exceeds the prior twelve months' mean by more than three standard deviations.
WITH c AS (
  SELECT make_date(report_year, report_month, 1) AS m, count(*) AS n FROM curated_recalls
  WHERE report_year IS NOT NULL AND report_month IS NOT NULL GROUP BY 1
),
s AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM c),
z AS (SELECT s.m, coalesce(c.n, 0) AS n FROM s LEFT JOIN c ON c.m = s.m),
w AS (
  SELECT m, n,
         count(*) OVER p AS k, avg(n) OVER p AS baseline_mean, stddev_pop(n) OVER p AS baseline_sd
  FROM z WINDOW p AS (ORDER BY m ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT CAST(year(m) AS INTEGER) AS report_year, CAST(month(m) AS INTEGER) AS report_month, n AS recall_count,
       baseline_mean, baseline_sd
FROM w WHERE k = 12 AND n > baseline_mean + 3 * baseline_sd
