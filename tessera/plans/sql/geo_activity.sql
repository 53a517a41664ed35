-- Monthly actions and users nearest to each place.
WITH a AS (
    SELECT DISTINCT action_id, user_id, action_ts, action_type, lat, lon FROM social_actions
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
p AS (SELECT DISTINCT place_id, lat, lon FROM places WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
n AS (
    SELECT action_id, user_id, action_ts, action_type, arg_min(place_id, (d, place_id)) AS place_id FROM (
        SELECT a.*, p.place_id, round(2 * 6371000 * asin(sqrt(pow(sin(radians(a.lat - p.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(p.lat)) * pow(sin(radians(a.lon - p.lon) / 2), 2)))) AS d
        FROM a CROSS JOIN p) GROUP BY ALL
)
SELECT CAST(date_trunc('month', action_ts) AS DATE) AS month, place_id, kind, place,
       count(*) FILTER (action_type = 'message') AS messages, count(*) FILTER (action_type = 'reaction') AS reactions,
       count(*) FILTER (action_type = 'subscription') AS subscriptions, count(*) AS actions, count(DISTINCT user_id) AS users
FROM n JOIN (SELECT place_id, min(kind) AS kind, min(name) AS place FROM places GROUP BY place_id) USING (place_id) GROUP BY ALL
