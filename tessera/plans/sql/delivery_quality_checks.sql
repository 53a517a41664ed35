-- Violations of each fixed data-quality rule on the raw log; object rules count current objects.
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
o AS (SELECT object_id AS order_id, CAST(json_extract(payload, '$.restaurant.id') AS BIGINT) AS restaurant_id FROM cur WHERE object_type = 'order'),
d AS (SELECT CAST(json_extract(payload, '$.order_id') AS BIGINT) AS order_id, CAST(json_extract(payload, '$.rate') AS INTEGER) AS rate FROM cur WHERE object_type = 'delivery'),
r AS (SELECT object_id AS restaurant_id FROM cur WHERE object_type = 'restaurant'),
n AS (SELECT count(*) AS rows FROM delivery_events),
checks AS (
    SELECT 'null_payload' AS rule, (SELECT count(*) FROM delivery_events WHERE payload IS NULL) AS violations
    UNION ALL SELECT 'bad_json', (SELECT count(*) FROM delivery_events WHERE payload IS NOT NULL
        AND coalesce((CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT', false) = false)
    UNION ALL SELECT 'unknown_type', (SELECT count(*) FROM delivery_events
        WHERE object_type IS NULL OR object_type NOT IN ('order', 'delivery', 'restaurant', 'courier'))
    UNION ALL SELECT 'duplicate', (SELECT coalesce(sum(c - 1), 0) FROM (
        SELECT count(*) AS c FROM delivery_events GROUP BY object_type, object_id, sent_ts))
    UNION ALL SELECT 'late', (SELECT count(*) FROM delivery_events WHERE received_ts > sent_ts + INTERVAL 1 HOUR)
    UNION ALL SELECT 'orphan_delivery', (SELECT count(*) FROM d WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = d.order_id))
    UNION ALL SELECT 'unknown_restaurant', (SELECT count(*) FROM o WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.restaurant_id = o.restaurant_id))
    UNION ALL SELECT 'bad_rate', (SELECT count(*) FROM d WHERE rate IS NULL OR rate NOT BETWEEN 1 AND 5)
)
SELECT rule, CAST(violations AS BIGINT) AS violations, CAST(n.rows AS BIGINT) AS rows FROM checks, n
