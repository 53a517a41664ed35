-- Daily lift of arm B over arm A in cumulative average check and conversion.
WITH c AS (SELECT * FROM @experiment_cumulative@ AS ec)
SELECT a.test_id, a.date, b.avg_check / nullif(a.avg_check, 0) - 1 AS avg_check_lift,
       b.conversion / nullif(a.conversion, 0) - 1 AS conversion_lift
FROM c a JOIN c b ON a.test_id = b.test_id AND a.date = b.date AND a."group" = 'A' AND b."group" = 'B'
