-- Calendar days between the first and last landing day with no usable raw file.
WITH folders AS (
  SELECT CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(f, '%Y-%m-%d') AS DATE) END AS d
  FROM (SELECT regexp_extract(expected_path, 'ingest_date=([^/]*)/', 1) AS f FROM landing_manifest
        UNION ALL
        SELECT regexp_extract(file_path, 'ingest_date=([^/]*)/', 1) FROM raw_payloads) AS x
),
days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM folders
),
covered AS (
  SELECT DISTINCT CAST(try_strptime(ingest_date, '%Y-%m-%d') AS DATE) AS day
  FROM raw_payloads
  WHERE octet_length(body) > 0 AND regexp_full_match(ingest_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
expected AS (
  SELECT CASE WHEN regexp_full_match(regexp_extract(expected_path, 'ingest_date=([^/]*)/', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(regexp_extract(expected_path, 'ingest_date=([^/]*)/', 1), '%Y-%m-%d') AS DATE) END AS day,
         count(*) AS n
  FROM landing_manifest GROUP BY 1
)
SELECT days.day, CAST(coalesce(expected.n, 0) AS BIGINT) AS runs_expected
FROM days
LEFT JOIN expected ON expected.day = days.day
WHERE days.day NOT IN (SELECT day FROM covered WHERE day IS NOT NULL)
