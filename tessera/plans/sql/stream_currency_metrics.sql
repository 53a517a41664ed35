-- Batch statement of the streamed currency report: first on-time version of each valid order,
-- valued at the latest rate on or before the order day.
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY sent_ts ASC, received_ts ASC) AS rk
        FROM delivery_events
        WHERE object_type = 'order' AND payload IS NOT NULL
          AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
          AND received_ts <= sent_ts + INTERVAL 7 DAY
    ) WHERE rk = 1
),
o AS (
    SELECT CAST(CAST(json_extract_string(payload, '$.date') AS TIMESTAMP) AS DATE) AS order_date,
           json_extract_string(payload, '$.currency') AS currency,
           CAST(json_extract_string(payload, '$.cost') AS DECIMAL(14, 2)) AS cost
    FROM first
),
r AS (
    SELECT o.*, (SELECT f.rub_rate FROM fx_rates f WHERE f.currency = o.currency AND f.rate_date <= o.order_date
                 ORDER BY f.rate_date DESC LIMIT 1) AS rub_rate
    FROM o
)
SELECT order_date, currency, count(*) AS orders, CAST(sum(cost) AS DECIMAL(18, 2)) AS amount,
       sum(CAST(cost AS DOUBLE) * rub_rate) AS amount_rub
FROM r GROUP BY order_date, currency
