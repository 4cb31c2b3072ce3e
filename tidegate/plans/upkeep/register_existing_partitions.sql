SELECT logday, h, m, starts_at AS partition_time, count(*) AS rows_on_disk,
       0::BIGINT AS visible_before, count(starts_at) AS visible_after
FROM ad_history
GROUP BY logday, h, m, starts_at
