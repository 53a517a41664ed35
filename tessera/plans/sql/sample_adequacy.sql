-- Conversion per arm, effect size and required sample size per test.
WITH v AS (SELECT test_id, "group", sum(visitors) AS visitors FROM ab_visitors GROUP BY 1, 2),
b AS (SELECT test_id, "group", count(DISTINCT visitorId) AS buyers FROM ab_orders GROUP BY 1, 2),
a AS (SELECT coalesce(v.test_id, b.test_id) AS test_id, coalesce(v."group", b."group") AS g, v.visitors, b.buyers
      FROM v FULL JOIN b ON v.test_id = b.test_id AND v."group" = b."group"),
t AS (SELECT test_id, CAST(sum(visitors) FILTER (WHERE g = 'A') AS BIGINT) AS visitors_a,
             CAST(sum(visitors) FILTER (WHERE g = 'B') AS BIGINT) AS visitors_b,
             sum(buyers) FILTER (WHERE g = 'A') AS buyers_a, sum(buyers) FILTER (WHERE g = 'B') AS buyers_b FROM a GROUP BY test_id),
p AS (SELECT *, CAST(buyers_a AS DOUBLE) / nullif(visitors_a, 0) AS p_a, CAST(buyers_b AS DOUBLE) / nullif(visitors_b, 0) AS p_b FROM t)
SELECT test_id, visitors_a, visitors_b, p_a, p_b, p_b / nullif(p_a, 0) - 1 AS rel_change, abs(1 - p_a / nullif(p_b, 0)) AS abs_ratio_change,
       CASE WHEN p_b <> p_a THEN power(1.959964 + 0.841621, 2) * (p_a * (1 - p_a) + p_b * (1 - p_b)) / power(p_b - p_a, 2) END AS n_required,
       least(visitors_a, visitors_b) >= CASE WHEN p_b <> p_a THEN power(1.959964 + 0.841621, 2) * (p_a * (1 - p_a) + p_b * (1 - p_b)) / power(p_b - p_a, 2) END AS enough
FROM p
