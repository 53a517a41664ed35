-- Current order table: current versions of orders, their restaurant's current name and the
-- latest current delivery pointing at each order.
WITH valid AS (
    SELECT * FROM delivery_events
    WHERE object_type IN ('order', 'delivery', 'restaurant', 'courier')
      AND payload IS NOT NULL
      AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
),
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY object_type, object_id ORDER BY sent_ts DESC, received_ts DESC) AS rn
        FROM valid
    ) WHERE rn = 1
),
orders AS (
    SELECT object_id AS order_id,
           CAST(json_extract_string(payload, '$.date') AS TIMESTAMP) AS order_ts,
           CAST(json_extract(payload, '$.restaurant.id') AS BIGINT) AS restaurant_id,
           CAST(json_extract(payload, '$.user.id') AS BIGINT) AS user_id,
           json_extract_string(payload, '$.currency') AS currency,
           CAST(json_extract_string(payload, '$.cost') AS DECIMAL(14, 2)) AS cost,
           CAST(json_extract_string(payload, '$.payment') AS DECIMAL(14, 2)) AS payment,
           CAST(json_extract_string(payload, '$.bonus_payment') AS DECIMAL(14, 2)) AS bonus_payment,
           json_extract_string(payload, '$.status') AS status
    FROM cur WHERE object_type = 'order'
),
rest AS (
    SELECT object_id AS restaurant_id, json_extract_string(payload, '$.name') AS restaurant_name
    FROM cur WHERE object_type = 'restaurant'
),
dl AS (
    SELECT order_id, courier_id, rate, tip_sum, delivery_ts FROM (
        SELECT CAST(json_extract(payload, '$.order_id') AS BIGINT) AS order_id,
               CAST(json_extract(payload, '$.courier_id') AS BIGINT) AS courier_id,
               CAST(json_extract(payload, '$.rate') AS INTEGER) AS rate,
               CAST(json_extract_string(payload, '$.tip_sum') AS DECIMAL(14, 2)) AS tip_sum,
               CAST(json_extract_string(payload, '$.delivery_ts') AS TIMESTAMP) AS delivery_ts,
               row_number() OVER (PARTITION BY CAST(json_extract(payload, '$.order_id') AS BIGINT)
                                  ORDER BY sent_ts DESC, received_ts DESC) AS rk
        FROM cur WHERE object_type = 'delivery'
    ) WHERE rk = 1
)
SELECT o.order_id, o.order_ts, o.restaurant_id, r.restaurant_name, o.user_id, o.currency, o.cost, o.payment,
       o.bonus_payment, o.status, d.courier_id, d.rate, d.tip_sum, d.delivery_ts
FROM orders o
LEFT JOIN rest r ON r.restaurant_id = o.restaurant_id
LEFT JOIN dl d ON d.order_id = o.order_id
