WITH s AS (SELECT work_id, avg(norm_cites) AS score FROM {{scored_works}} WHERE norm_cites IS NOT NULL GROUP BY work_id),
c AS (SELECT DISTINCT author_id, e.work_id, country_code, score FROM {{exploded_countries}} e JOIN s ON e.work_id = s.work_id
      WHERE author_id IS NOT NULL),
w AS (SELECT DISTINCT author_id, work_id, score FROM c),
k AS (SELECT DISTINCT author_id, country_code FROM c),
g AS (SELECT k.author_id, k.country_code, avg(w.score) FILTER (c.work_id IS NOT NULL) - avg(w.score) FILTER (c.work_id IS NULL) AS gap
      FROM k JOIN w ON w.author_id = k.author_id
           LEFT JOIN c ON c.author_id = k.author_id AND c.country_code = k.country_code AND c.work_id = w.work_id
      GROUP BY k.author_id, k.country_code)
SELECT country_code, avg(gap) AS mean_gap, median(gap) AS median_gap, count(*) AS n_authors
FROM g WHERE gap IS NOT NULL GROUP BY country_code HAVING count(*) >= 50
