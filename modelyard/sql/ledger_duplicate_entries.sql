-- File versions recorded more than once per environment and role.
SELECT environment, input_role, source_file, source_modified_ts, source_size,
       COUNT(*) AS entries, COUNT(DISTINCT batch_id) AS batches,
       MIN(ingested_ts) AS first_ingested_ts, MAX(ingested_ts) AS last_ingested_ts
FROM ingestion_ledger
GROUP BY environment, input_role, source_file, source_modified_ts, source_size
HAVING COUNT(*) > 1
