SELECT shard_id, sequence_no, arrived_at, partition_key, hex(payload) AS payload_hex,
       strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%d') AS logday,
       strftime(make_timestamp(epoch_us(arrived_at)), '%H') AS h
FROM device_stream
