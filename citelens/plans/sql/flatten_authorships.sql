WITH a AS (
  SELECT id, title,
         unnest(CASE WHEN authorships IS NULL OR len(authorships) = 0 THEN [NULL] ELSE authorships END) AS au
  FROM raw_works WHERE id IS NOT NULL)
SELECT id AS work_id, title AS work_title, au.author.id AS author_id, au.author.display_name AS author_name,
       au.author_position AS author_pos, au.is_corresponding,
       coalesce(list_aggr(au.countries, 'string_agg', '; '), '') AS countries,
       coalesce(list_aggr(list_transform(au.institutions, lambda x: x.display_name), 'string_agg', '; '), '') AS institution_names,
       coalesce(list_aggr(list_transform(au.affiliations, lambda x: x.raw_affiliation_string), 'string_agg', '; '), '') AS affiliation_strings
FROM a
