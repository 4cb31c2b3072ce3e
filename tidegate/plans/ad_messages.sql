-- Every ad message with its fields, its event time and its problem, if it has one.
WITH typed AS (
    SELECT *, make_timestamp(epoch_us(arrived_at)) AS arrival,
        members['uuid'] ->> '$' AS uuid,
        members['date'] ->> '$' AS "date",
        TRY_CAST(regexp_extract(members['ad_type'], '^-?\d+$') AS INTEGER) AS ad_type,
        members['ad_type_name'] ->> '$' AS ad_type_name,
        TRY_CAST(regexp_extract(members['timestamp'], '^-?\d+$') AS BIGINT) AS "timestamp"
    FROM ad_objects
), judged AS (
    SELECT *, CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN members IS NULL THEN 'not_object'
        WHEN (ad_type IS NULL AND members['ad_type'] <> 'null')
          OR ("timestamp" IS NULL AND members['timestamp'] <> 'null') THEN 'wrong_type'
        WHEN "timestamp" IS NULL THEN 'no_time'
        WHEN "timestamp" // 1000 NOT BETWEEN -62135596800 AND 253402300799 THEN 'time_range'
    END AS problem
    FROM typed
)
SELECT *, coalesce(problem IN ('empty', 'not_object', 'wrong_type'), false) AS is_bad,
    make_timestamp(CASE WHEN problem IS NULL THEN "timestamp" // 1000 END * 1000000) AS event_time
FROM judged
