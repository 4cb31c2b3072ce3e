SELECT date_trunc('minute', event_time) AS minute_start, ad_type, count(*) AS n_events,
       count(DISTINCT uuid) AS n_uuids
FROM ad_events
GROUP BY ALL
