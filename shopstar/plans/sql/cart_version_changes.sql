SELECT event_id, cart_id, version, op, net_value, previous_net,
       CAST(net_value - previous_net AS DECIMAL(18,2)) AS delta
FROM (
    SELECT event_id, cart_id, op, net_value,
           CAST(row_number() OVER w AS INTEGER) AS version,
           lag(net_value) OVER w AS previous_net
    FROM events_net
    WINDOW w AS (PARTITION BY cart_id ORDER BY event_time, event_id)
)
