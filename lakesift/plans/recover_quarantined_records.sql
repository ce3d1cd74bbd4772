-- The valid rows once ISO report dates are read as dates and a missing event id is taken
-- from the other records of its recall number, if those that have one agree.
WITH named AS (
  SELECT *,
    CASE WHEN trim(event_id, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(event_id, ' ') END AS event,
    CASE WHEN trim(recall_number, ' ') NOT IN ('', 'N/A', 'null', 'NULL') THEN trim(recall_number, ' ') END AS number
  FROM main.recall_records
),
donors AS (
  SELECT number, min(event) AS donor FROM named
  WHERE event IS NOT NULL AND number IS NOT NULL GROUP BY number HAVING count(DISTINCT event) = 1
),
recall_records AS (
  SELECT n.* EXCLUDE (event, number) REPLACE (
    coalesce(n.event, d.donor) AS event_id,
    CASE WHEN regexp_full_match(trim(n.report_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN replace(n.report_date, '-', '') ELSE n.report_date END AS report_date
  )
  FROM named AS n LEFT JOIN donors AS d USING (number)
)
SELECT * EXCLUDE (file_modified_at, validation_error) FROM {{classified_records}} WHERE validation_error IS NULL
