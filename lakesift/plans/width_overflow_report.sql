-- Cleaned columns holding values longer than the widths the SQL views declare.
WITH c AS (SELECT * FROM {{cleaned_records}})
SELECT column_name, CAST(width AS INTEGER) AS width, overflow_count, max_length FROM (
  SELECT 'event_id' AS column_name, 50 AS width, count(*) FILTER (WHERE length(event_id) > 50) AS overflow_count, CAST(max(length(event_id)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'recall_number' AS column_name, 50 AS width, count(*) FILTER (WHERE length(recall_number) > 50) AS overflow_count, CAST(max(length(recall_number)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'status' AS column_name, 50 AS width, count(*) FILTER (WHERE length(status) > 50) AS overflow_count, CAST(max(length(status)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'classification' AS column_name, 50 AS width, count(*) FILTER (WHERE length(classification) > 50) AS overflow_count, CAST(max(length(classification)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'product_type' AS column_name, 100 AS width, count(*) FILTER (WHERE length(product_type) > 100) AS overflow_count, CAST(max(length(product_type)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'recalling_firm' AS column_name, 300 AS width, count(*) FILTER (WHERE length(recalling_firm) > 300) AS overflow_count, CAST(max(length(recalling_firm)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'city' AS column_name, 100 AS width, count(*) FILTER (WHERE length(city) > 100) AS overflow_count, CAST(max(length(city)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'state' AS column_name, 50 AS width, count(*) FILTER (WHERE length(state) > 50) AS overflow_count, CAST(max(length(state)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'country' AS column_name, 100 AS width, count(*) FILTER (WHERE length(country) > 100) AS overflow_count, CAST(max(length(country)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'distribution_pattern' AS column_name, 500 AS width, count(*) FILTER (WHERE length(distribution_pattern) > 500) AS overflow_count, CAST(max(length(distribution_pattern)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'reason_for_recall' AS column_name, 2000 AS width, count(*) FILTER (WHERE length(reason_for_recall) > 2000) AS overflow_count, CAST(max(length(reason_for_recall)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'product_description' AS column_name, 2000 AS width, count(*) FILTER (WHERE length(product_description) > 2000) AS overflow_count, CAST(max(length(product_description)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'brand_name' AS column_name, 1000 AS width, count(*) FILTER (WHERE length(brand_name) > 1000) AS overflow_count, CAST(max(length(brand_name)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'generic_name' AS column_name, 1000 AS width, count(*) FILTER (WHERE length(generic_name) > 1000) AS overflow_count, CAST(max(length(generic_name)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'manufacturer_name' AS column_name, 1000 AS width, count(*) FILTER (WHERE length(manufacturer_name) > 1000) AS overflow_count, CAST(max(length(manufacturer_name)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'product_ndc' AS column_name, 1000 AS width, count(*) FILTER (WHERE length(product_ndc) > 1000) AS overflow_count, CAST(max(length(product_ndc)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'route' AS column_name, 500 AS width, count(*) FILTER (WHERE length(route) > 500) AS overflow_count, CAST(max(length(route)) AS INTEGER) AS max_length FROM c
UNION ALL
  SELECT 'source_file' AS column_name, 1000 AS width, count(*) FILTER (WHERE length(source_file) > 1000) AS overflow_count, CAST(max(length(source_file)) AS INTEGER) AS max_length FROM c
) AS w WHERE overflow_count > 0
