WITH parsed AS (
    SELECT *, CASE
        WHEN regexp_full_match(
            "date", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}(Z|[+-](0\d|1[0-8]):[0-5]\d)'
        ) AND "date" NOT LIKE '0000%'
        THEN epoch_ms(TRY_CAST("date" AS TIMESTAMPTZ))
    END AS stated_ms, strftime(make_timestamp(stated_ms * 1000), '%Y-%m-%d') AS stated_day
    FROM ad_events
)
SELECT logday, h, count(*) AS n_rows, count(*) FILTER (stated_ms IS NULL) AS n_unreadable,
       count(*) FILTER (stated_ms = "timestamp") AS n_equal,
       count(*) FILTER (stated_ms <> "timestamp" AND stated_day = logday) AS n_same_day,
       count(*) FILTER (stated_ms <> "timestamp" AND stated_day <> logday) AS n_other_day
FROM parsed
GROUP BY ALL
