-- The storage listing with the parts of each path, and the time of its newest file.
SELECT file_path, size_bytes, make_timestamp(epoch_us(modified_at)) AS modified_at,
       split_part(file_path, '/', 1) AS sink_name,
       regexp_replace(file_path, '/?[^/]*$', '') AS folder,
       split_part(file_path, '/', -1) AS file_name,
       NOT regexp_matches(file_path, '(^|/)[._]') AS is_data,
       make_timestamp(max(epoch_us(modified_at)) OVER ()) AS listed_at
FROM file_listing
