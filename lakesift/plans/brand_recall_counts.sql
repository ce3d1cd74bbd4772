-- Curated recalls per upper-cased, trimmed brand name; a brand counts once per row.
SELECT brand, count(*) AS recall_count, max(report_date) AS last_report_date
FROM (
  SELECT unnest(list_distinct(list_transform(string_split(brand_name, '|'), lambda b: upper(trim(b, ' '))))) AS brand, report_date
  FROM curated_recalls WHERE brand_name IS NOT NULL
) AS x
WHERE brand <> ''
GROUP BY brand
