SELECT shard_id, count(*) AS n_records, count(*) FILTER (NOT is_utf8) AS n_invalid_utf8,
       count(*) FILTER (members IS NULL) AS n_sentinel,
       count(members) FILTER ((members['name'] ->> '$') IS NULL) AS n_dropped,
       count(*) FILTER ((members['name'] ->> '$') = 'error') AS n_named_error,
       n_records - n_dropped AS n_stored
FROM stream_objects
GROUP BY shard_id
