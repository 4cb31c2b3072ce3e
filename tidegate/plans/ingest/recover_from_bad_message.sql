SELECT topic_partition,
    (SELECT bool_or(is_bad AND payload IS NOT NULL) FROM ad_messages) AS was_stopped,
    count(event_time) AS n_stored,
    count(payload) FILTER (is_bad) AS n_quarantined,
    count(*) FILTER (payload IS NULL OR problem IN ('no_time', 'time_range')) AS n_skipped
FROM ad_messages
GROUP BY topic_partition
