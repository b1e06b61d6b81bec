SELECT count(*) AS papers, round_even(avg(cited_by_count), 2) AS avg_cites,
       round_even(avg(norm_cites), 3) AS avg_norm
FROM {{scored_works}} s
