-- Landed raw files that no landing run expected.
SELECT file_path, run_id, landed_at, CAST(octet_length(body) AS BIGINT) AS size_bytes
FROM raw_payloads AS p
WHERE NOT EXISTS (SELECT 1 FROM landing_manifest AS m WHERE m.expected_path = p.file_path)
