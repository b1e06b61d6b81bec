WITH s AS {{scored_works}},
t AS (SELECT work_id, count(DISTINCT countries) > 1 AS is_international FROM authorships GROUP BY work_id)
SELECT t.is_international, avg(s.norm_cites) AS mean_norm,
       quantile_cont(s.norm_cites, 0.5) AS median_norm, count(*) AS n
FROM t LEFT JOIN s ON t.work_id = s.work_id GROUP BY t.is_international
