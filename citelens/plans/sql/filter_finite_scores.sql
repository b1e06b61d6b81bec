SELECT work_id, year, norm_cites FROM {{scored_works}} s
WHERE norm_cites IS NOT NULL AND isfinite(norm_cites) AND norm_cites <= 5.0
