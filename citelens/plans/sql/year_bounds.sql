SELECT min(year) AS min_year, max(year) AS max_year, greatest(min(year), 2018) AS default_lo
FROM works WHERE year IS NOT NULL HAVING count(*) > 0
