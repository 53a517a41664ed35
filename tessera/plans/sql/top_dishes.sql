-- Five dishes with the largest ordered quantity per restaurant over current closed orders.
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
lines AS (
    SELECT CAST(json_extract(payload, '$.restaurant.id') AS BIGINT) AS restaurant_id, object_id AS order_id,
           unnest(from_json(json_extract(payload, '$.items'),
                            '[{"id": "VARCHAR", "name": "VARCHAR", "quantity": "BIGINT"}]')) AS item
    FROM cur WHERE object_type = 'order' AND json_extract_string(payload, '$.status') = 'CLOSED'
),
per AS (
    SELECT restaurant_id, item.id AS dish_id, max(item.name) AS dish_name, CAST(sum(item.quantity) AS BIGINT) AS quantity,
           count(DISTINCT order_id) AS orders
    FROM lines GROUP BY restaurant_id, item.id
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY restaurant_id ORDER BY quantity DESC, dish_id ASC) AS INTEGER) AS rank FROM per)
SELECT restaurant_id, dish_id, dish_name, quantity, orders, rank FROM r WHERE rank <= 5
