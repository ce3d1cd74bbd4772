-- Per product code: distinct recalls and firms mentioning it, and their report date span.
SELECT code AS product_ndc, count(DISTINCT (event_id, recall_number)) AS recall_count,
       count(DISTINCT recalling_firm) AS firm_count,
       min(report_date) AS first_report_date, max(report_date) AS last_report_date
FROM (SELECT unnest(string_split(product_ndc, '|')) AS code, * FROM curated_recalls WHERE product_ndc IS NOT NULL) AS x
WHERE code <> ''
GROUP BY code
