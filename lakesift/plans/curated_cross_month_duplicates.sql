-- Keys held in more than one year-month partition of the curated table.
SELECT event_id, recall_number, count(DISTINCT (report_year, report_month)) AS partition_count,
       min(report_date) AS first_report_date, max(report_date) AS last_report_date
FROM curated_recalls
GROUP BY event_id, recall_number
HAVING count(DISTINCT (report_year, report_month)) > 1
