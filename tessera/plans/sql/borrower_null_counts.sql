-- Nulls per borrower column before and after cleaning.
WITH c AS (SELECT * FROM @clean_borrowers@ AS cb),
u AS (
  SELECT 'children' AS "column", (SELECT count(*) FILTER (WHERE children IS NULL) FROM borrowers) AS raw_nulls, (SELECT count(*) FILTER (WHERE children IS NULL) FROM c) AS clean_nulls
  UNION ALL SELECT 'days_employed' AS "column", (SELECT count(*) FILTER (WHERE days_employed IS NULL OR isnan(days_employed)) FROM borrowers) AS raw_nulls, (SELECT count(*) FILTER (WHERE days_employed IS NULL OR isnan(days_employed)) FROM c) AS clean_nulls
  UNION ALL SELECT 'dob_years' AS "column", (SELECT count(*) FILTER (WHERE dob_years IS NULL) FROM borrowers) AS raw_nulls, (SELECT count(*) FILTER (WHERE dob_years IS NULL) FROM c) AS clean_nulls
  UNION ALL SELECT 'education' AS "column", (SELECT count(*) FILTER (WHERE education IS NULL) FROM borrowers) AS raw_nulls, (SELECT count(*) FILTER (WHERE education IS NULL) FROM c) AS clean_nulls
  UNION ALL SELECT 'education_id' AS "column", (SELECT count(*) FILTER (WHERE education_id IS NULL) FROM borrowers) AS raw_nulls, (SELECT count(*) FILTER (WHERE education_id IS NULL) FROM c) AS clean_nulls
  UNION ALL SELECT 'family_status' AS "column", (SELECT count(*) FILTER (WHERE family_status IS NULL) FROM borrowers) AS raw_nulls, (SELECT count(*) FILTER (WHERE family_status IS NULL) FROM c) AS clean_nulls
  UNION ALL SELECT 'family_status_id' AS "column", (SELECT count(*) FILTER (WHERE family_status_id IS NULL) FROM borrowers) AS raw_nulls, (SELECT count(*) FILTER (WHERE family_status_id IS NULL) FROM c) AS clean_nulls
  UNION ALL SELECT 'gender' AS "column", (SELECT count(*) FILTER (WHERE gender IS NULL) FROM borrowers) AS raw_nulls, (SELECT count(*) FILTER (WHERE gender IS NULL) FROM c) AS clean_nulls
  UNION ALL SELECT 'income_type' AS "column", (SELECT count(*) FILTER (WHERE income_type IS NULL) FROM borrowers) AS raw_nulls, (SELECT count(*) FILTER (WHERE income_type IS NULL) FROM c) AS clean_nulls
  UNION ALL SELECT 'debt' AS "column", (SELECT count(*) FILTER (WHERE debt IS NULL) FROM borrowers) AS raw_nulls, (SELECT count(*) FILTER (WHERE debt IS NULL) FROM c) AS clean_nulls
  UNION ALL SELECT 'total_income' AS "column", (SELECT count(*) FILTER (WHERE total_income IS NULL OR isnan(total_income)) FROM borrowers) AS raw_nulls, (SELECT count(*) FILTER (WHERE total_income IS NULL OR isnan(total_income)) FROM c) AS clean_nulls
  UNION ALL SELECT 'purpose' AS "column", (SELECT count(*) FILTER (WHERE purpose IS NULL) FROM borrowers) AS raw_nulls, (SELECT count(*) FILTER (WHERE purpose IS NULL) FROM c) AS clean_nulls)
SELECT "column", raw_nulls, clean_nulls, (SELECT count(*) FROM borrowers) AS raw_rows, (SELECT count(*) FROM c) AS clean_rows FROM u
