WITH stored AS (
    SELECT sink_name, substr(folder, length(sink_name) + 2) AS partition_name, listed_at,
           count(*) AS n_files, sum(size_bytes)::BIGINT AS n_bytes
    FROM listed_files
    WHERE is_data AND contains(folder, '/')
    GROUP BY ALL
), compared AS (
    SELECT *, try_strptime(partition_name, 'logday=%Y-%m-%d/h=%H/m=%M') AS starts_at, coalesce(
        strftime(starts_at, 'logday=%Y-%m-%d/h=%H/m=%M') = partition_name AND year(starts_at) >= 1,
        false
    ) AS is_valid
    FROM stored FULL JOIN catalog_partitions USING (sink_name, partition_name)
)
SELECT sink_name, partition_name,
    CASE
        WHEN registered_at IS NULL AND is_valid
            AND starts_at + INTERVAL 65 SECOND <= listed_at THEN 'add'
        WHEN registered_at IS NOT NULL AND n_files IS NULL THEN 'drop'
        WHEN registered_at IS NOT NULL AND NOT is_valid THEN 'review'
    END AS action,
    coalesce(n_files, 0) AS n_files, coalesce(n_bytes, 0) AS n_bytes
FROM compared
WHERE action IS NOT NULL
