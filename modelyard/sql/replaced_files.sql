-- Listed files whose path was consumed (same environment and role) only in other versions.
WITH prev AS (
  SELECT environment, input_role, source_file, source_modified_ts, source_size, batch_id,
         ROW_NUMBER() OVER (PARTITION BY environment, input_role, source_file
                            ORDER BY ingested_ts DESC, source_modified_ts DESC, source_size DESC, batch_id DESC) AS rn
  FROM ingestion_ledger)
SELECT f.file_id, f.file_path AS source_file, f.environment, f.input_role,
       f.modified_ts AS current_modified_ts, f.size_bytes AS current_size,
       p.source_modified_ts AS previous_modified_ts, p.source_size AS previous_size, p.batch_id AS previous_batch_id
FROM landed_files f
JOIN prev p ON p.rn = 1 AND p.environment = f.environment AND p.input_role = f.input_role AND p.source_file = f.file_path
WHERE NOT EXISTS (
  SELECT 1 FROM ingestion_ledger l
  WHERE l.environment = f.environment AND l.input_role = f.input_role AND l.source_file = f.file_path
    AND l.source_modified_ts = f.modified_ts AND l.source_size = f.size_bytes)
