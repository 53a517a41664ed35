-- Cleaned, categorised borrowers: group-median fills, repairs, filters, dedup, income band, purpose class.
WITH m1 AS (SELECT income_type, quantile_cont(total_income, 0.5) AS med FROM borrowers GROUP BY income_type),
s1 AS (SELECT b.children, abs(b.days_employed) AS days_employed, b.dob_years, b.education, b.education_id,
              b.family_status, b.family_status_id, b.gender, b.income_type, b.debt,
              coalesce(b.total_income, m1.med) AS total_income, b.purpose
       FROM borrowers b LEFT JOIN m1 ON m1.income_type = b.income_type),
s3 AS (SELECT * FROM s1 WHERE children IS NULL OR children NOT IN (-1, 20)),
m2 AS (SELECT income_type, quantile_cont(days_employed, 0.5) AS med FROM s3 GROUP BY income_type),
s6 AS (SELECT s3.children, coalesce(s3.days_employed, m2.med) AS days_employed, s3.dob_years, lower(s3.education) AS education,
              s3.education_id, s3.family_status, s3.family_status_id, s3.gender, s3.income_type, s3.debt,
              CAST(trunc(s3.total_income) AS BIGINT) AS total_income, s3.purpose
       FROM s3 LEFT JOIN m2 ON m2.income_type = s3.income_type),
s7 AS (SELECT DISTINCT * FROM s6)
SELECT *,
  CASE WHEN total_income IS NULL OR total_income < 0 THEN NULL WHEN total_income <= 30000 THEN 'E'
       WHEN total_income <= 50000 THEN 'D' WHEN total_income <= 200000 THEN 'C'
       WHEN total_income <= 1000000 THEN 'B' ELSE 'A' END AS total_income_category,
  CASE WHEN contains(purpose, 'автом') THEN 'операции с автомобилем'
       WHEN contains(purpose, 'жил') OR contains(purpose, 'недвиж') THEN 'операции с недвижимостью'
       WHEN contains(purpose, 'свад') THEN 'проведение свадьбы'
       WHEN contains(purpose, 'образов') THEN 'получение образования' END AS purpose_category
FROM s7
