WITH fields AS (
    SELECT 'ad_topic' AS topic, arrival, members,
           unnest(['uuid', 'date', 'ad_type', 'ad_type_name', 'timestamp']) AS field_name
    FROM ad_messages WHERE NOT is_bad
    UNION ALL
    SELECT 'device_topic', arrival, members, unnest(['deviceId', 'name', 'ctime'])
    FROM device_messages WHERE NOT is_bad
)
SELECT topic, date_trunc('hour', arrival) AS hour_start, field_name,
       count(*) FILTER (members[field_name] IS NULL) AS n_absent,
       count(*) FILTER (members[field_name] = 'null') AS n_null,
       count(*) FILTER (members[field_name] = '""') AS n_empty,
       count(*) FILTER (members[field_name] NOT IN ('null', '""')) AS n_filled
FROM fields
GROUP BY ALL
