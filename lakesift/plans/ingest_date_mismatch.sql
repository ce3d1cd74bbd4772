-- Landing runs whose date parameter is invalid or differs from the date folder of their path.
WITH m AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(ingest_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(trim(ingest_date, ' '), '%Y-%m-%d') AS DATE) END AS param,
    CASE WHEN regexp_full_match(regexp_extract(expected_path, 'ingest_date=([^/]*)/', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(regexp_extract(expected_path, 'ingest_date=([^/]*)/', 1), '%Y-%m-%d') AS DATE) END AS path_date
  FROM landing_manifest
)
SELECT run_id, ingest_date, path_date, triggered_at,
       CASE WHEN param IS NULL THEN 'invalid_parameter' ELSE 'date_mismatch' END AS reason
FROM m
WHERE param IS NULL OR param IS DISTINCT FROM path_date
