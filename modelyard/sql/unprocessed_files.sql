-- File versions with lines that no batch has consumed (the batch parameter is 'none').
SELECT f.environment, f.input_role, f.file_path AS source_file, f.modified_ts AS source_modified_ts,
       f.size_bytes AS source_size
FROM landed_files f
WHERE EXISTS (SELECT 1 FROM customer_rows r WHERE r.file_id = f.file_id)
  AND NOT EXISTS (
    SELECT 1 FROM ingestion_ledger l
    WHERE l.environment = f.environment AND l.input_role = f.input_role AND l.batch_id <> 'none'
      AND l.source_file = f.file_path AND l.source_modified_ts = f.modified_ts AND l.source_size = f.size_bytes)
