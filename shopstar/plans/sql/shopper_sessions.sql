WITH e AS (SELECT * FROM events WHERE userId IS NOT NULL),
g AS (
    SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY userId ORDER BY event_time) IS NULL
                     OR event_time - lag(event_time) OVER (PARTITION BY userId ORDER BY event_time) >= INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM e
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY userId ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT userId AS user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(DISTINCT cart_id) AS carts
FROM s GROUP BY userId, sid
