WITH folders AS (
    SELECT folder, substr(folder, length(sink_name) + 2) AS partition_name, listed_at,
           count(*) FILTER (is_data) AS n_files, max(modified_at) FILTER (is_data) AS last_data_at,
           max(modified_at) FILTER (file_name = '_SUCCESS') AS marker_at
    FROM listed_files
    GROUP BY ALL
)
SELECT folder, n_files, last_data_at, marker_at, CASE
    WHEN n_files = 0 THEN 'empty'
    WHEN marker_at < last_data_at THEN 'stale'
    WHEN marker_at IS NOT NULL THEN 'ok'
    WHEN starts_at + INTERVAL 1 HOUR <= listed_at - INTERVAL 5 SECOND THEN 'missing'
    ELSE 'open'
END AS status
FROM (SELECT *, try_strptime(partition_name, 'logday=%Y-%m-%d/h=%H') AS starts_at FROM folders)
WHERE strftime(starts_at, 'logday=%Y-%m-%d/h=%H') = partition_name AND year(starts_at) >= 1
