-- Curated recalls, distinct firms and distinct events per country.
SELECT country, count(*) AS recall_count,
       count(DISTINCT recalling_firm) AS firm_count,
       count(DISTINCT event_id) AS event_count
FROM curated_recalls
GROUP BY country
