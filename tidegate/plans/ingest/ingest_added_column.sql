SELECT logday, h,
    CASE WHEN arrival >= TIMESTAMP '2024-10-28 00:00:00' THEN members['placement'] ->> '$' END
        AS placement,
    count(*) AS n_rows
FROM ad_events
WHERE is_closed
GROUP BY ALL
