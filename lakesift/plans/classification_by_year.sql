-- Curated recalls per report year split into Class I, II, III and other.
SELECT report_year,
       count(*) FILTER (WHERE lower(trim(classification, ' ')) = 'class i') AS class_i,
       count(*) FILTER (WHERE lower(trim(classification, ' ')) = 'class ii') AS class_ii,
       count(*) FILTER (WHERE lower(trim(classification, ' ')) = 'class iii') AS class_iii,
       count(*) FILTER (WHERE lower(trim(classification, ' ')) IS DISTINCT FROM 'class i'
                          AND lower(trim(classification, ' ')) IS DISTINCT FROM 'class ii'
                          AND lower(trim(classification, ' ')) IS DISTINCT FROM 'class iii') AS other_class,
       count(*) AS total_count
FROM curated_recalls
GROUP BY report_year
ORDER BY report_year
