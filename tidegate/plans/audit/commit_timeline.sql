WITH seen AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, arrival) + INTERVAL 10 SECOND AS seen_at
    FROM ad_events
), marks AS (
    SELECT seen_at AS moment,
        max(max(event_time)) OVER (ORDER BY seen_at) - INTERVAL 5 SECOND AS mark
    FROM seen
    GROUP BY seen_at
), commits AS (
    SELECT ends_at, min(moment) AS committed_at
    FROM (SELECT ends_at, min(seen_at) AS first_seen FROM seen GROUP BY ends_at)
    JOIN marks ON moment >= first_seen AND mark >= ends_at
    GROUP BY ends_at
)
SELECT logday, h, m, count(*) AS n_rows, committed_at,
       count(*) FILTER (seen_at <= committed_at) AS rows_at_commit,
       count(DISTINCT seen_at) FILTER (seen_at > committed_at) AS n_reopened
FROM seen LEFT JOIN commits USING (ends_at)
GROUP BY ALL
