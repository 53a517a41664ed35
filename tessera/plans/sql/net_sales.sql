-- Daily gross, cancelled, refunded and net value of current orders per currency.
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
o AS (
    SELECT CAST(CAST(json_extract_string(payload, '$.date') AS TIMESTAMP) AS DATE) AS order_date,
           json_extract_string(payload, '$.currency') AS currency,
           CAST(json_extract_string(payload, '$.cost') AS DECIMAL(14, 2)) AS cost,
           json_extract_string(payload, '$.status') AS status
    FROM cur WHERE object_type = 'order'
)
SELECT order_date, currency, count(*) AS orders,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(18, 2)) AS gross,
       CAST(coalesce(sum(CASE WHEN status = 'CANCELLED' THEN cost END), 0) AS DECIMAL(18, 2)) AS cancelled,
       CAST(coalesce(sum(CASE WHEN status = 'REFUNDED' THEN cost END), 0) AS DECIMAL(18, 2)) AS refunded,
       CAST(coalesce(sum(cost), 0) - coalesce(sum(CASE WHEN status = 'CANCELLED' THEN cost END), 0)
            - coalesce(sum(CASE WHEN status = 'REFUNDED' THEN cost END), 0) AS DECIMAL(18, 2)) AS net
FROM o GROUP BY order_date, currency
