WITH s AS {{scored_works}},
a AS (SELECT id AS work_id, unnest(authorships) AS au FROM raw_works WHERE id IS NOT NULL),
i AS (SELECT work_id, unnest(au.institutions) AS inst FROM a),
p AS (SELECT i.inst.display_name AS institution_name, i.inst.country_code AS country_code, s.norm_cites
      FROM i LEFT JOIN s ON i.work_id = s.work_id)
SELECT institution_name, country_code, quantile_cont(norm_cites, 0.5) AS institution_median_norm,
       quantile_cont(norm_cites, 0.9) AS p90, count(*) AS n_works
FROM p WHERE institution_name IS NOT NULL AND country_code IS NOT NULL
GROUP BY institution_name, country_code HAVING count(*) >= 50
