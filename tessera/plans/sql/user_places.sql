-- Home place, latest place and moves of every user with located actions.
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
),
s AS (SELECT *, lag(place_id) OVER (PARTITION BY user_id ORDER BY action_ts, action_id) AS before FROM n),
h AS (
    SELECT user_id, arg_min(place_id, (-days, place_id)) AS home_place_id
    FROM (SELECT user_id, place_id, count(DISTINCT CAST(action_ts AS DATE)) AS days FROM n GROUP BY ALL) GROUP BY ALL
)
SELECT s.user_id, count(DISTINCT CAST(action_ts AS DATE)) AS days, any_value(home_place_id) AS home_place_id,
       arg_max(place_id, (action_ts, action_id)) AS last_place_id, count(*) FILTER (before <> place_id) AS moves
FROM s JOIN h USING (user_id) GROUP BY s.user_id
