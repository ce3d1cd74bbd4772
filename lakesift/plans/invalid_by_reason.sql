-- Quarantined records per rejection reason, largest first.
SELECT validation_error, count(*) AS invalid_record_count
FROM {{classified_records}}
WHERE validation_error IS NOT NULL
GROUP BY validation_error
ORDER BY invalid_record_count DESC, validation_error
