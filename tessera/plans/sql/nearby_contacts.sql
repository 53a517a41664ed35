-- The ten nearest people within a kilometre who share a community with each user.
WITH latest AS (
    SELECT user_id, arg_max(lat, (action_ts, action_id)) AS lat, arg_max(lon, (action_ts, action_id)) AS lon
    FROM social_actions WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY user_id
),
m AS (
    SELECT user_id, community_id FROM social_actions WHERE action_type IN ('join', 'leave') AND community_id IS NOT NULL
    GROUP BY ALL HAVING arg_max(action_type, (action_ts, action_id)) = 'join'
),
pairs AS (
    SELECT a.user_id, b.user_id AS contact_id, count(*) AS shared_communities
    FROM m a JOIN m b ON a.community_id = b.community_id AND a.user_id <> b.user_id GROUP BY ALL
),
near AS (
    SELECT pairs.*, CAST(round(2 * 6371000 * asin(sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) AS BIGINT) AS distance_m
    FROM pairs JOIN latest a USING (user_id) JOIN latest b ON b.user_id = contact_id
)
SELECT user_id, contact_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY distance_m, contact_id) AS INTEGER) AS rank, distance_m, shared_communities
FROM near WHERE distance_m <= 1000 QUALIFY rank <= 10
