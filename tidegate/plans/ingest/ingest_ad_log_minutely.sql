SELECT uuid, "date", ad_type, ad_type_name, "timestamp", logday, h, m
FROM ad_events
WHERE is_closed
