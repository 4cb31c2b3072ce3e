SELECT uuid, "date", ad_type, ad_type_name, "timestamp", logday, h, m
FROM ad_events
WHERE is_closed
QUALIFY uuid IS NULL
     OR row_number() OVER (PARTITION BY uuid, "date", ad_type, ad_type_name, "timestamp") = 1
