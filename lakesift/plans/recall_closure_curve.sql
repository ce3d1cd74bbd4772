-- Kaplan-Meier share of recalls still open after each number of days, per classification, as of 2025-06-30.
WITH r AS (
  SELECT upper(trim(classification, ' ')) AS class_label,
    coalesce(termination_date <= DATE '2025-06-30', false) AS closed,
    CASE WHEN closed THEN termination_date ELSE DATE '2025-06-30' END - recall_initiation_date AS days
  FROM curated_recalls
  WHERE recall_initiation_date <= DATE '2025-06-30' AND report_date <= DATE '2025-06-30'
    AND (termination_date IS NULL OR termination_date >= recall_initiation_date)
),
closings AS (SELECT class_label, days, count(*) AS closed_count FROM r WHERE closed GROUP BY ALL),
risks AS (
  SELECT c.*, (SELECT count(*) FROM r WHERE r.class_label IS NOT DISTINCT FROM c.class_label AND r.days >= c.days) AS at_risk
  FROM closings AS c
)
SELECT class_label, CAST(days AS INTEGER) AS days_open, at_risk, closed_count,
  product(1 - closed_count / at_risk) OVER (PARTITION BY class_label ORDER BY days) AS open_share
FROM risks
