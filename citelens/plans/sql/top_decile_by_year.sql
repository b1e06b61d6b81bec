WITH s AS {{scored_works}},
t AS (SELECT year, quantile_cont(norm_cites, 0.9) AS t FROM s WHERE year IS NOT NULL GROUP BY year)
SELECT s.work_id, s.year, s.norm_cites, coalesce(s.norm_cites >= t.t, false) AS is_top_decile
FROM s LEFT JOIN t ON s.year = t.year
