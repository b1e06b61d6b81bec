SELECT year, avg(cited_by_count) AS year_mean, count(*) AS n_rows
FROM works WHERE year IS NOT NULL GROUP BY year
