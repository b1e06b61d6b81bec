WITH s AS {{scored_works}},
a AS (SELECT id AS work_id, unnest(authorships) AS au FROM raw_works WHERE id IS NOT NULL),
i AS (SELECT work_id, unnest(au.institutions) AS inst FROM a),
p AS (SELECT i.inst.id AS institution_id, i.inst.display_name AS institution_name, s.norm_cites
      FROM i LEFT JOIN s ON i.work_id = s.work_id)
SELECT institution_id, institution_name, quantile_cont(norm_cites, 0.5) AS institution_median_norm,
       quantile_cont(norm_cites, 0.9) AS p90, count(norm_cites) AS n_works
FROM p WHERE institution_id IS NOT NULL AND institution_name IS NOT NULL
GROUP BY institution_id, institution_name HAVING count(norm_cites) >= 50
