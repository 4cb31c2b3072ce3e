SELECT file_path, sink_name, size_bytes,
       (epoch_us(listed_at) - epoch_us(modified_at)) // 1000000 AS age_seconds,
       folder IN (SELECT folder FROM listed_files WHERE is_data) AS folder_has_data
FROM listed_files
WHERE NOT is_data AND file_name <> '_SUCCESS' AND age_seconds > 3600
