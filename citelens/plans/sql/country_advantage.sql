WITH s AS {{scored_works}}
SELECT a.countries AS country_code, avg(s.norm_cites) AS country_advantage, count(*) AS n_works
FROM authorships a LEFT JOIN s ON a.work_id = s.work_id
WHERE a.countries IS NOT NULL
GROUP BY a.countries HAVING count(*) >= 50
