-- Per firm key (spelling variants merged): recalls, events, Class I, open recalls, date span.
SELECT firm_key, count(*) AS recall_count, count(DISTINCT event_id) AS event_count,
       count(*) FILTER (WHERE lower(trim(classification, ' ')) = 'class i') AS class_i_count,
       count(*) FILTER (WHERE termination_date IS NULL) AS open_count,
       min(report_date) AS first_report_date, max(report_date) AS last_report_date
FROM (SELECT *, trim(regexp_replace(lower(nfc_normalize(recalling_firm)), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS firm_key FROM curated_recalls WHERE recalling_firm IS NOT NULL) AS f
GROUP BY firm_key
