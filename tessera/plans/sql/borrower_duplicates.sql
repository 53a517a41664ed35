-- Repeated rows as stored and after lower-casing education.
SELECT (SELECT count(*) FROM borrowers) AS rows,
       (SELECT count(*) FROM borrowers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM borrowers)) AS dup_raw,
       (SELECT count(*) FROM borrowers) - (SELECT count(*) FROM (
          SELECT DISTINCT children, days_employed, dob_years, lower(education), education_id, family_status,
                 family_status_id, gender, income_type, debt, total_income, purpose FROM borrowers)) AS dup_lower
