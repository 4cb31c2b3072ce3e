-- The stored ad rows, with their event time and the start of their partition if it is valid.
SELECT uuid, date_text AS "date", ad_type, ad_type_name, timestamp_ms AS "timestamp",
    nullif(logday, '') AS logday, nullif(h, '') AS h, nullif(m, '') AS m, file_name,
    make_timestamp(CASE WHEN timestamp_ms // 1000 BETWEEN -62135596800 AND 253402300799
                        THEN timestamp_ms // 1000 END * 1000000) AS event_time,
    CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M') = spelled AND year(parsed) >= 1
         THEN parsed END AS starts_at
FROM (
    SELECT *, logday || ' ' || h || ':' || m AS spelled,
           try_strptime(spelled, '%Y-%m-%d %H:%M') AS parsed
    FROM ad_log
)
