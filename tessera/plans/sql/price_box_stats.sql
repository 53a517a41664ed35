-- Box-plot numbers of cleaned listing prices by room count.
WITH c AS (SELECT rooms, last_price FROM @clean_listings@ AS cl WHERE last_price IS NOT NULL),
q AS (SELECT rooms, count(*) AS n, quantile_cont(last_price, 0.25) AS q1, quantile_cont(last_price, 0.5) AS median,
             quantile_cont(last_price, 0.75) AS q3 FROM c GROUP BY rooms),
w AS (SELECT q.rooms, min(c.last_price) FILTER (WHERE c.last_price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
             max(c.last_price) FILTER (WHERE c.last_price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
      FROM c JOIN q ON q.rooms IS NOT DISTINCT FROM c.rooms GROUP BY q.rooms)
SELECT q.rooms, q.n, q.q1, q.median, q.q3, w.whisker_lo, w.whisker_hi,
       (SELECT count(*) FROM c WHERE c.rooms IS NOT DISTINCT FROM q.rooms AND (c.last_price < w.whisker_lo OR c.last_price > w.whisker_hi)) AS outliers
FROM q JOIN w ON w.rooms IS NOT DISTINCT FROM q.rooms
