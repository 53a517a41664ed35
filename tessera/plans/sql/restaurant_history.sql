-- Type-2 name history: versions whose name differs from the previous version, with validity.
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
    SELECT DISTINCT object_id AS restaurant_id, sent_ts,
           first_value(json_extract_string(payload, '$.name')) OVER (
               PARTITION BY object_id, sent_ts ORDER BY received_ts DESC) AS name
    FROM valid WHERE object_type = 'restaurant'
),
c AS (
    SELECT *, lag(sent_ts) OVER (PARTITION BY restaurant_id ORDER BY sent_ts) AS prev_ts,
           lag(name) OVER (PARTITION BY restaurant_id ORDER BY sent_ts) AS prev_name
    FROM v
),
k AS (SELECT restaurant_id, name, sent_ts FROM c WHERE prev_ts IS NULL OR prev_name IS DISTINCT FROM name)
SELECT restaurant_id, name, sent_ts AS valid_from,
       lead(sent_ts) OVER (PARTITION BY restaurant_id ORDER BY sent_ts) AS valid_to,
       lead(sent_ts) OVER (PARTITION BY restaurant_id ORDER BY sent_ts) IS NULL AS is_current
FROM k
