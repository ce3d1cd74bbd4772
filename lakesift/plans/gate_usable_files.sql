-- Landing runs whose expected file exists and is not empty.
SELECT m.run_id, m.expected_path, true AS "exists", CAST(octet_length(p.body) AS BIGINT) AS size_bytes, true AS is_usable
FROM landing_manifest AS m JOIN raw_payloads AS p ON p.file_path = m.expected_path
WHERE octet_length(p.body) > 0
