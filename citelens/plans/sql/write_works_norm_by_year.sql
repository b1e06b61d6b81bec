SELECT work_id, year, venue, cited_by_count, norm_cites FROM {{scored_works}} s
