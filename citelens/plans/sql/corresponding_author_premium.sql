WITH s AS {{scored_works}}
SELECT a.is_corresponding, avg(s.norm_cites) AS mean_norm,
       quantile_cont(s.norm_cites, 0.5) AS median_norm, count(*) AS n
FROM authorships a LEFT JOIN s ON a.work_id = s.work_id
WHERE a.is_corresponding IS NOT NULL GROUP BY a.is_corresponding
