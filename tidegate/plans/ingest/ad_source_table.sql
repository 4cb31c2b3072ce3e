SELECT topic_partition, topic_offset, uuid, "date", ad_type, ad_type_name, "timestamp", event_time
FROM ad_messages
WHERE NOT is_bad
