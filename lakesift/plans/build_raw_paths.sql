-- The raw path built from each run's date parameter and run id, and whether it is the expected one.
SELECT run_id, ingest_date, built_path, expected_path, coalesce(built_path = expected_path, false) AS matches_expected
FROM (
  SELECT *, 'lake://landing/raw/drug_enforcement/ingest_date=' || strftime(d, '%Y-%m-%d') || '/enforcement_' || run_id || '.json' AS built_path
  FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(ingest_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(trim(ingest_date, ' '), '%Y-%m-%d') AS DATE) END AS d
    FROM landing_manifest
  ) AS a
) AS b
