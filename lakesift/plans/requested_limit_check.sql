-- Each landing run's requested record limit read as a 32-bit integer, and whether it is usable.
SELECT run_id, requested_limit, limit_value, coalesce(limit_value >= 1, false) AS is_valid
FROM (
  SELECT run_id, requested_limit,
    CASE WHEN regexp_full_match(trim(requested_limit, ' '), '[0-9]+')
         THEN TRY_CAST(trim(requested_limit, ' ') AS INTEGER) END AS limit_value
  FROM landing_manifest
) AS t
