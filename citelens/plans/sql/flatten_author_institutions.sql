WITH a AS (SELECT id AS work_id, unnest(authorships) AS au FROM raw_works WHERE id IS NOT NULL),
i AS (SELECT work_id, au, unnest(au.institutions) AS inst FROM a)
SELECT work_id, au.author.id AS author_id, au.author.display_name AS author_name,
       au.author_position AS author_pos, inst.id AS institution_id, inst.display_name AS institution_name,
       inst.country_code AS country_code
FROM i
