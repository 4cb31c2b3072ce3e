WITH folders AS (
    SELECT sink_name, folder, count(*) AS n, list(size_bytes) AS sizes,
           greatest((sum(size_bytes) + 134217727) // 134217728, 1) AS ideal
    FROM listed_files
    WHERE is_data
    GROUP BY ALL
), sinks AS (
    SELECT sink_name, count(*) AS n_folders, list_sort(flatten(list(sizes))) AS sizes,
           sum(ideal)::BIGINT AS ideal_files, first(folder ORDER BY n DESC, folder) AS worst_folder
    FROM folders
    GROUP BY sink_name
)
SELECT sink_name, n_folders, len(sizes) AS n_files, list_sum(sizes)::BIGINT AS total_bytes,
       len([size FOR size IN sizes IF size < 67108864]) AS n_small,
       sizes[(len(sizes) + 1) // 2] AS median_bytes, ideal_files, worst_folder
FROM sinks
