-- Per recall event: valid recalls, firms, report date span and classes.
SELECT event_id, count(*) AS recall_count, count(DISTINCT recalling_firm) AS firm_count,
       min(report_date) AS first_report_date, max(report_date) AS last_report_date,
       coalesce(list_sort(list(DISTINCT classification) FILTER (WHERE classification IS NOT NULL)), []) AS classes
FROM {{classified_records}}
WHERE validation_error IS NULL
GROUP BY event_id
