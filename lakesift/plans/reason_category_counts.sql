-- Curated recalls per reason category (text before the first colon) with the Class I share.
SELECT trim(split_part(reason_for_recall, ':', 1), ' ') AS category, count(*) AS recall_count,
       avg(CASE WHEN lower(trim(classification, ' ')) = 'class i' THEN 1.0 ELSE 0.0 END) AS class_i_share
FROM curated_recalls
WHERE reason_for_recall IS NOT NULL
GROUP BY 1
