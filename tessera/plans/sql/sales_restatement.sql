-- Sales of each month and currency as known when the month closed, and as known now.
WITH v AS (
    SELECT DISTINCT object_id, sent_ts, received_ts, CAST(date_trunc('month', CAST(json_extract_string(payload, '$.date') AS TIMESTAMP)) AS DATE) AS month,
           json_extract_string(payload, '$.currency') AS currency, coalesce(json_extract_string(payload, '$.status'), '') NOT IN ('CANCELLED', 'REFUNDED') AS sold,
           coalesce(CAST(json_extract_string(payload, '$.cost') AS DECIMAL(14, 2)), 0) AS cost
    FROM delivery_events WHERE object_type = 'order' AND payload IS NOT NULL AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
),
moments AS (SELECT DISTINCT month AS closed, month + INTERVAL 1 MONTH AS until, TRUE AS reported FROM v WHERE month IS NOT NULL
            UNION ALL SELECT NULL, TIMESTAMP '9999-01-01', FALSE),
seen AS (
    SELECT * FROM v JOIN moments ON received_ts < until
    QUALIFY row_number() OVER (PARTITION BY object_id, until ORDER BY sent_ts DESC, received_ts DESC) = 1
)
SELECT month, currency, count(*) FILTER (reported AND sold) AS orders_reported,
       CAST(coalesce(sum(cost) FILTER (reported AND sold), 0) AS DECIMAL(18, 2)) AS sales_reported,
       count(*) FILTER (NOT reported AND sold) AS orders_final, CAST(coalesce(sum(cost) FILTER (NOT reported AND sold), 0) AS DECIMAL(18, 2)) AS sales_final,
       sales_final - sales_reported AS restated
FROM seen WHERE month IS NOT NULL AND (NOT reported OR month = closed) GROUP BY month, currency
