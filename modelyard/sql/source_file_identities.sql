-- Each listed file version with at least one line, and its line count.
SELECT f.file_id, f.file_path AS source_file, f.modified_ts AS source_modified_ts, f.size_bytes AS source_size,
       f.input_role, f.environment, c.line_count
FROM landed_files f
JOIN (SELECT file_id, COUNT(*) AS line_count FROM customer_rows GROUP BY file_id) c ON c.file_id = f.file_id
