-- Distinct normalised settlement names with their raw spellings and listings.
SELECT regexp_replace(replace(replace(locality_name, 'ё', 'е'), 'Ё', 'Е'), '^[^А-Я]+([А-Я])', '\1') AS locality_name,
       count(DISTINCT locality_name) AS spellings, count(*) AS listings
FROM listings WHERE locality_name IS NOT NULL GROUP BY 1
