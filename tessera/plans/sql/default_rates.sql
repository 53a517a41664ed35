-- Borrowers, defaulters and default rate per non-null value of four dimensions.
WITH c AS (SELECT * FROM @clean_borrowers@ AS cb),
s AS (SELECT 'children' AS dimension, CAST(children AS VARCHAR) AS value, debt FROM c
      UNION ALL SELECT 'family_status', family_status, debt FROM c
      UNION ALL SELECT 'total_income_category', total_income_category, debt FROM c
      UNION ALL SELECT 'purpose_category', purpose_category, debt FROM c)
SELECT dimension, value, count(*) AS borrowers, CAST(sum(debt) AS BIGINT) AS defaulters,
       sum(debt) / count(*) AS default_rate
FROM s WHERE value IS NOT NULL GROUP BY dimension, value
