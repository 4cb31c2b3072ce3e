WITH records AS (
    SELECT *, make_timestamp(epoch_us(arrived_at)) AS arrival,
        date_trunc('hour', arrival) AS hour_start
    FROM device_stream
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY shard_id, date_trunc('second', arrival)) AS in_second,
              count(*) OVER (PARTITION BY shard_id, hour_start, partition_key) AS of_key
    FROM records
)
SELECT shard_id, hour_start, count(*) AS n_records, sum(octet_length(payload))::BIGINT AS n_bytes,
       max(in_second) AS peak_per_second,
       first(partition_key ORDER BY of_key DESC, partition_key) AS top_key,
       max(of_key) AS top_key_records
FROM counted
GROUP BY ALL
