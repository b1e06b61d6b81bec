SELECT id, updated_date, cited_by_count, CAST(coalesce(len(authorships), 0) AS INTEGER) AS n_authors
FROM raw_works WHERE id IS NOT NULL
