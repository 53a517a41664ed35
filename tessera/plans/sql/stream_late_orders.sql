-- Orders delivered more than an hour after their time, or not at all though an hour has passed.
WITH v AS (
    SELECT * FROM delivery_events WHERE object_type IN ('order', 'delivery', 'restaurant', 'courier') AND received_ts <= sent_ts + INTERVAL 7 DAY
    AND payload IS NOT NULL AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
),
o AS (
    SELECT object_id AS order_id, CAST(json_extract_string(payload, '$.restaurant.id') AS BIGINT) AS restaurant_id,
           CAST(json_extract_string(payload, '$.date') AS TIMESTAMP) AS order_ts, json_extract_string(payload, '$.status') AS status
    FROM v WHERE object_type = 'order' QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY sent_ts, received_ts) = 1
),
d AS (
    SELECT CAST(json_extract_string(payload, '$.order_id') AS BIGINT) AS order_id, min(CAST(json_extract_string(payload, '$.delivery_ts') AS TIMESTAMP)) AS delivery_ts
    FROM v WHERE object_type = 'delivery' GROUP BY 1
)
SELECT order_id, restaurant_id, order_ts, delivery_ts FROM o LEFT JOIN d USING (order_id)
WHERE status IS DISTINCT FROM 'CANCELLED' AND coalesce(delivery_ts, (SELECT max(sent_ts) FROM v)) > order_ts + INTERVAL 60 MINUTE
