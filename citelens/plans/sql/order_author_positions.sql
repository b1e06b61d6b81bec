WITH s AS {{scored_works}},
e AS (SELECT a.author_pos, avg(s.norm_cites) AS mean_norm,
             quantile_cont(s.norm_cites, 0.5) AS median_norm, count(*) AS n
      FROM authorships a LEFT JOIN s ON a.work_id = s.work_id
      WHERE a.author_pos IS NOT NULL GROUP BY a.author_pos),
std AS (SELECT bool_and(author_pos IN ('first', 'middle', 'last')) AS ok FROM e)
SELECT CAST(CASE WHEN std.ok THEN CASE author_pos WHEN 'first' THEN 1 WHEN 'middle' THEN 2 ELSE 3 END
            ELSE row_number() OVER (ORDER BY round(mean_norm, 10) DESC NULLS LAST, author_pos) END AS INTEGER) AS ord,
       author_pos, mean_norm, median_norm, n
FROM e, std
