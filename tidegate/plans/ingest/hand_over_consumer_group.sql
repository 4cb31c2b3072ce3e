WITH positions AS (
    SELECT DISTINCT ON (topic_partition) topic_partition, next_offset AS start_offset
    FROM group_offsets
    WHERE consumer_group = 'ad_ingest' AND topic = 'ad_topic'
    ORDER BY topic_partition, committed_at DESC, next_offset DESC NULLS LAST
), cuts AS (
    SELECT topic_partition, min(topic_offset) AS cut
    FROM ad_messages
    WHERE arrival >= TIMESTAMP '2024-10-28 00:00:00'
    GROUP BY ALL
), judged AS (
    SELECT *, coalesce(topic_offset >= start_offset, true) AS is_read,
           coalesce(topic_offset < cut, true) AS is_first
    FROM ad_messages
    LEFT JOIN positions USING (topic_partition)
    LEFT JOIN cuts USING (topic_partition)
)
SELECT topic_partition, start_offset,
       coalesce(max(topic_offset + 1) FILTER (is_read AND is_first), start_offset) AS handover_offset,
       coalesce(max(topic_offset + 1) FILTER (is_read), start_offset) AS final_offset,
       count(*) FILTER (is_read AND is_first) AS n_read_first,
       count(*) FILTER (is_read AND NOT is_first) AS n_read_second,
       count(event_time) FILTER (is_read) AS n_stored
FROM judged
GROUP BY topic_partition, start_offset
