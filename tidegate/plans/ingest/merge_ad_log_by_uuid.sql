SELECT DISTINCT ON (uuid) uuid, "date", ad_type, ad_type_name, "timestamp",
    strftime(event_time, '%Y-%m-%d') AS logday, strftime(event_time, '%H') AS h,
    CASE
        WHEN was_loaded THEN 'kept'
        WHEN bool_or(was_loaded) OVER (PARTITION BY uuid) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (
    SELECT uuid, "date", ad_type, ad_type_name, "timestamp", event_time, true AS was_loaded
    FROM ad_history
    UNION ALL
    SELECT uuid, "date", ad_type, ad_type_name, "timestamp", event_time, false FROM ad_events
)
WHERE uuid IS NOT NULL AND event_time IS NOT NULL
ORDER BY uuid, "timestamp" DESC, ad_type DESC NULLS LAST, ad_type_name DESC NULLS LAST,
         "date" DESC NULLS LAST, was_loaded DESC
