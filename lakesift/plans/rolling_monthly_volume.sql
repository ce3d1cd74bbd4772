-- Zero-filled monthly counts with a trailing three-month total and the change from the prior month.
WITH c AS (
  SELECT make_date(report_year, report_month, 1) AS m, count(*) AS n FROM curated_recalls
  WHERE report_year IS NOT NULL AND report_month IS NOT NULL GROUP BY 1
),
s AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM c),
z AS (SELECT s.m, coalesce(c.n, 0) AS n FROM s LEFT JOIN c ON c.m = s.m)
SELECT CAST(year(m) AS INTEGER) AS report_year, CAST(month(m) AS INTEGER) AS report_month, n AS recall_count,
       CAST(sum(n) OVER (ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_3_month_count,
       n - lag(n) OVER (ORDER BY m) AS change_from_prior
FROM z
