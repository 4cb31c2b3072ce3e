-- Every device message with its fields, whether it is bad, and its event time.
WITH typed AS (
    SELECT *, make_timestamp(epoch_us(arrived_at)) AS arrival,
        members['deviceId'] ->> '$' AS deviceId,
        members['name'] ->> '$' AS name,
        TRY_CAST(regexp_extract(members['ctime'], '^-?\d+$') AS BIGINT) AS ctime
    FROM device_objects
)
SELECT *,
    members IS NULL OR coalesce(ctime IS NULL AND members['ctime'] <> 'null', false) AS is_bad,
    make_timestamp(
        CASE WHEN ctime // 1000 BETWEEN -62135596800 AND 253402300799
            THEN ctime // 1000 END * 1000000
    ) AS event_time
FROM typed
