WITH s AS (SELECT work_id, avg(norm_cites) AS score FROM {{scored_works}} GROUP BY work_id),
c AS (SELECT DISTINCT e.work_id, country_code, score FROM {{exploded_countries}} e JOIN s ON e.work_id = s.work_id),
d AS (SELECT code, avg(score) AS mean FROM (SELECT min(country_code) AS code, min(score) AS score FROM c GROUP BY work_id HAVING count(*) = 1) GROUP BY code)
SELECT a.country_code AS country_a, b.country_code AS country_b, count(*) AS n_works, avg(a.score) AS mean_norm,
       min(da.mean) AS domestic_a, min(db.mean) AS domestic_b
FROM c a JOIN c b ON a.work_id = b.work_id AND a.country_code < b.country_code
     LEFT JOIN d da ON da.code = a.country_code LEFT JOIN d db ON db.code = b.country_code
GROUP BY a.country_code, b.country_code HAVING count(*) >= 50
