WITH messages AS (
    SELECT 'ad_topic' AS topic, * FROM ad_topic UNION ALL SELECT 'device_topic', * FROM device_topic
), positions AS (
    SELECT DISTINCT ON (consumer_group, topic, topic_partition)
        consumer_group, topic, topic_partition, next_offset AS resume_offset
    FROM group_offsets
    ORDER BY consumer_group, topic, topic_partition, committed_at DESC, next_offset DESC NULLS LAST
), judged AS (
    SELECT *, resume_offset IS NULL OR topic_offset >= resume_offset AS is_unread
    FROM (SELECT DISTINCT consumer_group, topic FROM group_offsets)
    JOIN messages USING (topic)
    LEFT JOIN positions USING (consumer_group, topic, topic_partition)
)
SELECT consumer_group, topic, topic_partition, resume_offset, max(topic_offset) + 1 AS end_offset,
    count(*) FILTER (is_unread) AS n_unread,
    make_timestamp(min(epoch_us(arrived_at)) FILTER (is_unread)) AS oldest_unread_at,
    CASE
        WHEN resume_offset IS NULL THEN 'none'
        WHEN resume_offset < min(topic_offset) THEN 'expired'
        WHEN resume_offset > end_offset THEN 'ahead'
        WHEN resume_offset = end_offset THEN 'current'
        ELSE 'behind'
    END AS status
FROM judged
GROUP BY consumer_group, topic, topic_partition, resume_offset
