-- Keys whose winning version landed before some superseded version.
SELECT event_id, recall_number,
       max(file_modified_at) FILTER (WHERE validation_error IS NULL) AS winner_landed_at,
       max(file_modified_at) AS last_landed_at, count(*) AS version_count
FROM {{classified_records}}
WHERE validation_error IS NULL OR validation_error = 'duplicate_event_recall'
GROUP BY event_id, recall_number
HAVING count(*) >= 2
   AND max(file_modified_at) FILTER (WHERE validation_error IS NULL) < max(file_modified_at)
