SELECT date_trunc('minute', arrival) AS minute_start, count(*) AS n_messages,
       count(*) FILTER (is_bad) AS n_bad, count(problem) FILTER (NOT is_bad) AS n_untimed,
       count(event_time) AS n_timed, n_bad / n_messages AS bad_share
FROM ad_messages
GROUP BY minute_start
