SELECT * FROM {{scored_works}} s
