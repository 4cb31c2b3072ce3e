SELECT uuid, "timestamp" AS timestamp_ms, count(*) FILTER (was_sent) AS n_topic,
       count(*) FILTER (NOT was_sent) AS n_table, if(n_table < n_topic, 'lost', 'extra') AS verdict
FROM (
    SELECT uuid, "timestamp", event_time, true AS was_sent FROM ad_events
    UNION ALL
    SELECT uuid, "timestamp", event_time, false FROM ad_history
)
WHERE event_time BETWEEN (SELECT min(arrival) FROM ad_messages)
                     AND (SELECT max(event_time) FROM ad_history)
GROUP BY uuid, "timestamp"
HAVING n_topic <> n_table
