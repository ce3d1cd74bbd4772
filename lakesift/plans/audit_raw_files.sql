-- Per landing run: whether its expected raw file landed, its size, and whether it is usable.
SELECT m.run_id, m.expected_path,
       p.file_path IS NOT NULL AS "exists",
       CAST(octet_length(p.body) AS BIGINT) AS size_bytes,
       coalesce(p.file_path IS NOT NULL AND octet_length(p.body) > 0, false) AS is_usable
FROM landing_manifest AS m
LEFT JOIN raw_payloads AS p ON p.file_path = m.expected_path
