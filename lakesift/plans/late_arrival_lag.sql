-- Days between a record's report date and the UTC landing day of its file, in buckets.
SELECT lag_bucket, count(*) AS record_count, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (
  SELECT lag, CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 30 THEN '0-30' WHEN lag <= 180 THEN '31-180'
                   WHEN lag <= 365 THEN '181-365' ELSE '366+' END AS lag_bucket
  FROM (SELECT date_diff('day', report_date, CAST(file_modified_at AS DATE)) AS lag
        FROM {{cleaned_records}} WHERE report_date IS NOT NULL) AS l
) AS b
GROUP BY lag_bucket
