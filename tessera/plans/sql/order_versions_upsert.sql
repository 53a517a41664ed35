-- Per order: distinct versions, the status of the first and of the latest version, the latest cost.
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
v AS (
    SELECT object_id, sent_ts, payload,
           row_number() OVER (PARTITION BY object_id ORDER BY sent_ts DESC, received_ts DESC) AS last_rk,
           row_number() OVER (PARTITION BY object_id ORDER BY sent_ts ASC, received_ts DESC) AS first_rk
    FROM valid WHERE object_type = 'order'
)
SELECT object_id AS order_id,
       count(DISTINCT sent_ts) AS versions,
       max(CASE WHEN first_rk = 1 THEN json_extract_string(payload, '$.status') END) AS first_status,
       max(CASE WHEN last_rk = 1 THEN json_extract_string(payload, '$.status') END) AS status,
       max(CASE WHEN last_rk = 1 THEN CAST(json_extract_string(payload, '$.cost') AS DECIMAL(14, 2)) END) AS cost,
       max(sent_ts) AS last_sent_ts
FROM v GROUP BY object_id
