WITH both_topics AS (
    SELECT 'ad_topic' AS topic, topic_partition, topic_offset, payload, is_bad FROM ad_messages
    UNION ALL
    SELECT 'device_topic', topic_partition, topic_offset, payload, is_bad FROM device_messages
), judged AS (
    SELECT *, min(topic_offset) FILTER (is_bad AND payload IS NOT NULL)
              OVER (PARTITION BY topic, topic_partition) AS stop
    FROM both_topics
)
SELECT topic, topic_partition, count(*) AS n_messages, count(payload) FILTER (is_bad) AS n_fatal,
       stop AS first_fatal_offset,
       count(*) FILTER (NOT is_bad AND (stop IS NULL OR topic_offset < stop)) AS n_good_before
FROM judged
GROUP BY ALL
