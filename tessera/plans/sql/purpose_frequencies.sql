-- Frequency, share and rank of each exact purpose text.
SELECT purpose, rows, rows / sum(rows) OVER () AS share,
       CAST(row_number() OVER (ORDER BY rows DESC, purpose) AS INTEGER) AS rank
FROM (SELECT purpose, count(*) AS rows FROM borrowers WHERE purpose IS NOT NULL GROUP BY purpose)
