-- Holds as long as each partition fits one file of the target size.
SELECT logday, h, m, count(DISTINCT file_name) AS files_before, count(*) AS n_rows,
       count(DISTINCT uuid) AS n_uuids, min("timestamp") AS min_timestamp_ms,
       max("timestamp") AS max_timestamp_ms, 1::BIGINT AS files_after
FROM ad_history
GROUP BY logday, h, m
