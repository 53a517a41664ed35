-- Actions, users and located actions of every date and type, each action once.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM social_actions)
SELECT CAST(action_ts AS DATE) AS action_date, action_type, count(*) AS actions, count(DISTINCT user_id) AS users,
       count(*) FILTER (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) AS located
FROM a GROUP BY ALL
