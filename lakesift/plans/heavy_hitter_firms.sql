-- Firms holding at least one percent of valid records, with exact counts.
WITH v AS (
  SELECT recalling_firm FROM {{classified_records}}
  WHERE validation_error IS NULL AND recalling_firm IS NOT NULL
), n AS (SELECT count(*) AS total FROM v)
SELECT recalling_firm, CAST(count(*) AS DOUBLE) AS est_count, count(*) / max(n.total) AS est_share
FROM v, n
GROUP BY recalling_firm
HAVING count(*) >= 0.01 * max(n.total)
