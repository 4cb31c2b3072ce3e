SELECT topic_partition, topic_offset, payload, problem AS reason
FROM ad_messages
WHERE problem IS NOT NULL
