-- Distinct cart feed events with the net value of their lines (fact rounding).
WITH
events AS (
    SELECT DISTINCT ON (event_id) * FROM cart_feed ORDER BY event_id
),
events_net AS (
    SELECT e.*, CASE WHEN op = 'delete' THEN NULL ELSE coalesce(list_sum([
        CAST(round_even((round_even(x.price * x.quantity * 100.0, 0) / 100.0
            - round_even(round_even(x.price * x.quantity * 100.0, 0) / 100.0 * x.discountPercentage / 100.0 * 100.0, 0) / 100.0)
            * 100.0, 0) / 100.0 AS DECIMAL(18,2))
        FOR x IN coalesce(products, [])]), CAST(0 AS DECIMAL(18,2))) END AS net_value
    FROM events e
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY event_time DESC, event_id DESC) AS rn FROM events
    ) WHERE rn = 1
)
