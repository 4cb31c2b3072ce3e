WITH unquoted AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(members['ad_type'] ->> '$', '^-?\d+$') AS INTEGER) AS ad_type,
        TRY_CAST(regexp_extract(members['timestamp'] ->> '$', '^-?\d+$') AS BIGINT) AS "timestamp"
    )
    FROM ad_messages
    WHERE problem IS NOT NULL
), scaled AS (
    SELECT * REPLACE (
        if("timestamp" >= 1000000000000000, "timestamp" // 1000, "timestamp") AS "timestamp"
    )
    FROM unquoted
    WHERE ad_type IS NOT NULL OR coalesce(members['ad_type'], 'null') = 'null'
)
SELECT topic_partition, topic_offset, uuid, "date", ad_type, ad_type_name, "timestamp",
       strftime(make_timestamp("timestamp" // 1000 * 1000000), '%Y-%m-%d') AS logday,
       strftime(make_timestamp("timestamp" // 1000 * 1000000), '%H') AS h,
       strftime(make_timestamp("timestamp" // 1000 * 1000000), '%M') AS m
FROM scaled
WHERE "timestamp" // 1000 BETWEEN -62135596800 AND 253402300799
