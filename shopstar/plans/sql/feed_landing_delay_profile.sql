SELECT CAST(landed_at AS DATE) AS dia, count(*) AS events, max(d) AS max_delay_seconds,
       count(*) FILTER (WHERE d > 3600) AS over_1h, count(*) FILTER (WHERE d > 86400) AS over_1d,
       count(*) FILTER (WHERE d > 604800) AS over_7d, count(*) FILTER (WHERE d < 0) AS negative
FROM (SELECT landed_at, CAST(floor(date_diff('microsecond', event_time, landed_at) / 1000000.0) AS BIGINT) AS d FROM events)
GROUP BY 1
