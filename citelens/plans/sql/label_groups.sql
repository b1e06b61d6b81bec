WITH s AS {{scored_works}},
t AS (SELECT work_id, count(DISTINCT countries) > 1 AS is_international FROM authorships GROUP BY work_id),
ip AS (SELECT t.is_international AS flag, avg(s.norm_cites) AS mean_norm,
              quantile_cont(s.norm_cites, 0.5) AS median_norm, count(*) AS n
       FROM t LEFT JOIN s ON t.work_id = s.work_id GROUP BY t.is_international),
cp AS (SELECT a.is_corresponding AS flag, avg(s.norm_cites) AS mean_norm,
              quantile_cont(s.norm_cites, 0.5) AS median_norm, count(*) AS n
       FROM authorships a LEFT JOIN s ON a.work_id = s.work_id
       WHERE a.is_corresponding IS NOT NULL GROUP BY a.is_corresponding)
SELECT 'international_premium' AS source,
       CASE WHEN flag THEN 'International' ELSE 'Single-country' END AS "group", mean_norm, median_norm, n FROM ip
UNION ALL
SELECT 'corresponding_author_premium', CASE WHEN flag THEN 'Corresponding' ELSE 'Not-corresponding' END,
       mean_norm, median_norm, n FROM cp
