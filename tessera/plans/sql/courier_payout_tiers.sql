-- Monthly pay of each courier by the tier of the month's mean rating.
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
d AS (
    SELECT CAST(json_extract(payload, '$.courier_id') AS BIGINT) AS courier_id,
           CAST(date_trunc('month', CAST(json_extract_string(payload, '$.delivery_ts') AS TIMESTAMP)) AS DATE) AS month,
           CAST(json_extract(payload, '$.rate') AS INTEGER) AS rate,
           CAST(json_extract_string(payload, '$.sum') AS DECIMAL(14, 2)) AS order_sum,
           CAST(json_extract_string(payload, '$.tip_sum') AS DECIMAL(14, 2)) AS tip_sum
    FROM cur WHERE object_type = 'delivery'
),
m AS (
    SELECT *, avg(rate) OVER (PARTITION BY courier_id, month) AS rate_avg FROM d WHERE courier_id IS NOT NULL AND month IS NOT NULL
),
t AS (
    SELECT *, CASE WHEN rate_avg >= 4.75 THEN 11 WHEN rate_avg >= 4.25 THEN 9 WHEN rate_avg >= 3.75 THEN 8
                   WHEN rate_avg >= 3.25 THEN 6 WHEN rate_avg >= 2.5 THEN 5 ELSE 4 END AS percent,
           CASE WHEN rate_avg >= 4.75 THEN 230 WHEN rate_avg >= 4.25 THEN 190 WHEN rate_avg >= 3.75 THEN 160
                WHEN rate_avg >= 3.25 THEN 130 WHEN rate_avg >= 2.5 THEN 110 ELSE 90 END AS least
    FROM m
)
SELECT courier_id, month, count(*) AS deliveries, any_value(rate_avg) AS rate_avg,
       sum(greatest(coalesce(order_sum, 0) * percent / 100, least)) AS payout, coalesce(sum(tip_sum), 0) AS tips_total
FROM t GROUP BY courier_id, month
