SELECT 'works' AS dataset, count(*) AS n_rows FROM raw_works WHERE id IS NOT NULL
UNION ALL
SELECT 'authorships', sum(CASE WHEN authorships IS NULL OR len(authorships) = 0 THEN 1 ELSE len(authorships) END)::BIGINT
FROM raw_works WHERE id IS NOT NULL
