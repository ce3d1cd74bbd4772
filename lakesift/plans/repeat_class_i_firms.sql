-- Firms with at least three Class I recalls within some 365-day span of report dates.
WITH r AS (
  SELECT trim(regexp_replace(lower(nfc_normalize(recalling_firm)), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS firm_key, report_date FROM curated_recalls
  WHERE lower(trim(classification, ' ')) = 'class i' AND recalling_firm IS NOT NULL
),
c AS (
  SELECT a.firm_key, a.report_date AS d, count(*) AS n
  FROM (SELECT DISTINCT firm_key, report_date FROM r) AS a
  JOIN r AS b ON a.firm_key = b.firm_key AND b.report_date BETWEEN a.report_date - 364 AND a.report_date
  GROUP BY a.firm_key, a.report_date
),
m AS (SELECT firm_key, max(n) AS mx FROM c GROUP BY firm_key)
SELECT m.firm_key, m.mx AS max_in_365_days, min(c.d) AS window_end
FROM m JOIN c ON c.firm_key = m.firm_key AND c.n = m.mx
WHERE m.mx >= 3
GROUP BY m.firm_key, m.mx
