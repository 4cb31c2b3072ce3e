SELECT topic, topic_partition,
    lag(topic_offset) OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) + 1
        AS first_missing,
    topic_offset - 1 AS last_missing, topic_offset - first_missing AS n_missing,
    make_timestamp(epoch_us(arrived_at)) AS resumed_at
FROM (
    SELECT 'ad_topic' AS topic, * FROM ad_topic UNION ALL SELECT 'device_topic', * FROM device_topic
)
QUALIFY n_missing > 0
