WITH positions AS (
    SELECT DISTINCT ON (topic_partition) topic_partition, next_offset AS resume_offset
    FROM group_offsets
    WHERE consumer_group = 'ad_ingest' AND topic = 'ad_topic'
    ORDER BY topic_partition, committed_at DESC, next_offset DESC NULLS LAST
), judged AS (
    SELECT *, resume_offset IS NULL OR topic_offset >= resume_offset AS is_read
    FROM ad_messages LEFT JOIN positions USING (topic_partition)
)
SELECT topic_partition, resume_offset, min(topic_offset) FILTER (is_read) AS first_offset,
       count(*) FILTER (is_read) AS n_read, count(event_time) FILTER (is_read) AS n_stored
FROM judged
GROUP BY ALL
