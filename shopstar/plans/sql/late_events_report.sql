SELECT event_id, cart_id, op, event_time, landed_at, delay_seconds, superseded FROM (
    SELECT *, CAST(floor(date_diff('microsecond', event_time, landed_at) / 1000000.0) AS BIGINT) AS delay_seconds,
           coalesce(min(landed_at) OVER (PARTITION BY cart_id ORDER BY event_time DESC, event_id DESC
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < landed_at, false) AS superseded
    FROM events
) WHERE date_diff('microsecond', event_time, landed_at) > 3600000000 OR superseded
