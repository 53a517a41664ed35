-- Purchase revenue per cohort and age, its running total and the total per cohort member.
WITH ud AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS d FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(d) AS cohort_date FROM ud GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date),
last AS (SELECT max(CAST(ts AS DATE)) AS last_date FROM events),
grid AS (
    SELECT s.cohort_date, a.age, s.cohort_size
    FROM sizes s, range(0, 8) a(age), last
    WHERE s.cohort_date + CAST(a.age AS INTEGER) <= last.last_date
),
rev AS (
    SELECT c.cohort_date, datediff('day', c.cohort_date, CAST(e.ts AS DATE)) AS age, sum(e.value) AS revenue
    FROM events e JOIN c USING (user_id)
    WHERE e.event_type = 'purchase' AND e.ts IS NOT NULL GROUP BY 1, 2
),
j AS (
    SELECT g.cohort_date, CAST(g.age AS INTEGER) AS age, g.cohort_size, coalesce(r.revenue, 0.0) AS revenue
    FROM grid g LEFT JOIN rev r ON r.cohort_date = g.cohort_date AND r.age = g.age
)
SELECT cohort_date, age, cohort_size, revenue,
       sum(revenue) OVER (PARTITION BY cohort_date ORDER BY age) AS cum_revenue,
       sum(revenue) OVER (PARTITION BY cohort_date ORDER BY age) / cohort_size AS ltv
FROM j
