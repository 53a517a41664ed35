-- Communities where members write a first message more often than overall.
WITH j AS (
    SELECT community_id, user_id, min(action_ts) AS joined FROM social_actions
    WHERE action_type = 'join' AND community_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
),
m AS (
    SELECT *, EXISTS (SELECT 1 FROM social_actions s WHERE s.action_type = 'message' AND s.user_id = j.user_id
                      AND s.community_id = j.community_id AND s.action_ts >= j.joined) AS wrote FROM j
)
SELECT community_id, count(*) AS members, count(*) FILTER (wrote) AS writers,
       count(*) FILTER (wrote) / count(*) AS conversion, (SELECT count(*) FILTER (wrote) / count(*) FROM m) AS overall
FROM m GROUP BY community_id HAVING conversion > overall
