WITH numbered AS (
    SELECT event_time, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS ends_at,
        (row_number() OVER (PARTITION BY topic_partition ORDER BY topic_offset) - 1) // (
            SELECT (count(*) + 7) // 8 AS n FROM device_topic
            GROUP BY topic_partition ORDER BY n DESC LIMIT 1
        ) + 1 AS round_no
    FROM device_messages
), batches AS (
    SELECT round_no::INTEGER AS round_no, count(*) AS n_read, count(event_time) AS n_stored,
           max(max(event_time)) OVER (ORDER BY round_no) - INTERVAL 5 SECOND AS watermark
    FROM numbered
    GROUP BY round_no
), gains AS (
    SELECT DISTINCT ends_at, round_no FROM numbered WHERE ends_at IS NOT NULL
), commits AS (
    SELECT ends_at, min(b.round_no) AS committed_in
    FROM gains g JOIN batches b ON b.round_no >= g.round_no AND b.watermark >= g.ends_at
    GROUP BY ends_at
)
SELECT *,
    (SELECT count(*) FROM commits WHERE committed_in = b.round_no) AS n_committed,
    (
        SELECT count(*) FROM gains g JOIN commits USING (ends_at)
        WHERE g.round_no = b.round_no AND committed_in < b.round_no
    ) AS n_republished
FROM batches b
