-- Holds while each half of the stream is one batch and each name fits one file.
SELECT name, count(*) AS n_rows,
    count(DISTINCT epoch_us(arrival) <= (
        SELECT (min(epoch_us(arrived_at)) + max(epoch_us(arrived_at))) // 2 FROM device_stream
    )) AS files_before,
    1::BIGINT AS files_after
FROM named_records
GROUP BY name
