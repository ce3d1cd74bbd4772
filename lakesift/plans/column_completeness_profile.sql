-- Null counts and shares of each cleaned record column.
WITH c AS (SELECT * FROM {{cleaned_records}})
  SELECT 'event_id' AS column_name, count(event_id) AS non_null_count, count(*) - count(event_id) AS null_count, (count(*) - count(event_id)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'recall_number' AS column_name, count(recall_number) AS non_null_count, count(*) - count(recall_number) AS null_count, (count(*) - count(recall_number)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'status' AS column_name, count(status) AS non_null_count, count(*) - count(status) AS null_count, (count(*) - count(status)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'classification' AS column_name, count(classification) AS non_null_count, count(*) - count(classification) AS null_count, (count(*) - count(classification)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'product_type' AS column_name, count(product_type) AS non_null_count, count(*) - count(product_type) AS null_count, (count(*) - count(product_type)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'recalling_firm' AS column_name, count(recalling_firm) AS non_null_count, count(*) - count(recalling_firm) AS null_count, (count(*) - count(recalling_firm)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'city' AS column_name, count(city) AS non_null_count, count(*) - count(city) AS null_count, (count(*) - count(city)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'state' AS column_name, count(state) AS non_null_count, count(*) - count(state) AS null_count, (count(*) - count(state)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'country' AS column_name, count(country) AS non_null_count, count(*) - count(country) AS null_count, (count(*) - count(country)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'distribution_pattern' AS column_name, count(distribution_pattern) AS non_null_count, count(*) - count(distribution_pattern) AS null_count, (count(*) - count(distribution_pattern)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'reason_for_recall' AS column_name, count(reason_for_recall) AS non_null_count, count(*) - count(reason_for_recall) AS null_count, (count(*) - count(reason_for_recall)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'product_description' AS column_name, count(product_description) AS non_null_count, count(*) - count(product_description) AS null_count, (count(*) - count(product_description)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'report_date' AS column_name, count(report_date) AS non_null_count, count(*) - count(report_date) AS null_count, (count(*) - count(report_date)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'recall_initiation_date' AS column_name, count(recall_initiation_date) AS non_null_count, count(*) - count(recall_initiation_date) AS null_count, (count(*) - count(recall_initiation_date)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'center_classification_date' AS column_name, count(center_classification_date) AS non_null_count, count(*) - count(center_classification_date) AS null_count, (count(*) - count(center_classification_date)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'termination_date' AS column_name, count(termination_date) AS non_null_count, count(*) - count(termination_date) AS null_count, (count(*) - count(termination_date)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'brand_name' AS column_name, count(brand_name) AS non_null_count, count(*) - count(brand_name) AS null_count, (count(*) - count(brand_name)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'generic_name' AS column_name, count(generic_name) AS non_null_count, count(*) - count(generic_name) AS null_count, (count(*) - count(generic_name)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'manufacturer_name' AS column_name, count(manufacturer_name) AS non_null_count, count(*) - count(manufacturer_name) AS null_count, (count(*) - count(manufacturer_name)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'product_ndc' AS column_name, count(product_ndc) AS non_null_count, count(*) - count(product_ndc) AS null_count, (count(*) - count(product_ndc)) / count(*) AS null_share FROM c
UNION ALL
  SELECT 'route' AS column_name, count(route) AS non_null_count, count(*) - count(route) AS null_count, (count(*) - count(route)) / count(*) AS null_share FROM c
