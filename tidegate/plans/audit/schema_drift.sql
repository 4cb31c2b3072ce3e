WITH objects AS (
    SELECT 'ad_topic' AS source_name, arrived_at, members,
           ['uuid', 'date', 'ad_type', 'ad_type_name', 'timestamp'] AS declared
    FROM ad_objects
    UNION ALL
    SELECT 'device_topic', arrived_at, members, ['deviceId', 'name', 'ctime'] FROM device_objects
    UNION ALL
    SELECT 'device_stream', arrived_at, members, ['deviceId', 'name'] FROM stream_objects
)
SELECT source_name, field.key AS field_name,
    CASE
        WHEN field.value[1] = '"' THEN 'string'
        WHEN field.value[1] = '{' THEN 'object'
        WHEN field.value[1] = '[' THEN 'array'
        WHEN field.value = 'null' THEN 'null'
        WHEN field.value IN ('true', 'false') THEN 'boolean'
        WHEN regexp_full_match(field.value, '-?\d+') THEN 'integer'
        ELSE 'decimal'
    END AS json_type,
    count(*) AS n_messages,
    make_timestamp(min(epoch_us(arrived_at))) AS first_seen,
    make_timestamp(max(epoch_us(arrived_at))) AS last_seen,
    list_contains(declared, field.key) AS is_declared
FROM (SELECT *, unnest(map_entries(members)) AS field FROM objects)
GROUP BY ALL
