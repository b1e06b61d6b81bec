WITH s AS {{scored_works}},
t AS (SELECT year, quantile_cont(norm_cites, 0.9) AS t FROM s WHERE year IS NOT NULL GROUP BY year),
f AS (SELECT s.work_id, s.year, coalesce(s.norm_cites >= t.t, false) AS top
      FROM s LEFT JOIN t ON s.year = t.year),
p AS (SELECT a.countries, f.year, f.top FROM authorships a LEFT JOIN f ON a.work_id = f.work_id),
cells AS (SELECT countries, year, count(*) AS n, avg(CAST(top AS INTEGER)) AS share
          FROM p GROUP BY countries, year)
SELECT countries AS country_code, avg(share) FILTER (WHERE year IS NOT NULL) AS avg_share_top10,
       sum(n)::BIGINT AS n_works
FROM cells WHERE countries IS NOT NULL GROUP BY countries
HAVING sum(n) >= 50 AND count(*) FILTER (WHERE year IS NOT NULL) > 0
