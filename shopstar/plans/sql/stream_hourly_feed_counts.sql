SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       op, count(*) AS events, count(DISTINCT cart_id) AS carts, count(DISTINCT userId) AS shoppers
FROM events WHERE landed_at <= event_time + INTERVAL 7 DAY
GROUP BY 1, 2, 3
