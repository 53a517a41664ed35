-- New, returning and refunded customers by week, with revenue.
WITH o AS (
    SELECT o_custkey, CAST(date_trunc('week', o_orderdate) AS DATE) AS week_start, coalesce(o_totalprice, 0) AS price,
           o_orderkey IN (SELECT l_orderkey FROM lineitem WHERE l_returnflag = 'R') AS refunded
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
n AS (SELECT *, week_start = min(week_start) OVER (PARTITION BY o_custkey) AS new FROM o)
SELECT week_start, count(DISTINCT o_custkey) AS customers, count(DISTINCT o_custkey) FILTER (new) AS new_customers,
       count(DISTINCT o_custkey) FILTER (NOT new) AS returning_customers,
       count(DISTINCT o_custkey) FILTER (refunded) AS refunded_customers,
       coalesce(sum(price) FILTER (new), 0) AS new_revenue, coalesce(sum(price) FILTER (NOT new), 0) AS returning_revenue
FROM n GROUP BY week_start
