-- Share of each daily cohort with any event at ages 0-7, not past the last event date.
WITH ud AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS d FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(d) AS cohort_date FROM ud GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date),
last AS (SELECT max(CAST(ts AS DATE)) AS last_date FROM events),
grid AS (
    SELECT s.cohort_date, a.age, s.cohort_size
    FROM sizes s, range(0, 8) a(age), last
    WHERE s.cohort_date + CAST(a.age AS INTEGER) <= last.last_date
),
act AS (
    SELECT c.cohort_date, datediff('day', c.cohort_date, ud.d) AS age, count(*) AS active
    FROM ud JOIN c USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_date, CAST(g.age AS INTEGER) AS age, g.cohort_size, coalesce(a.active, 0) AS active,
       coalesce(a.active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON a.cohort_date = g.cohort_date AND a.age = g.age
