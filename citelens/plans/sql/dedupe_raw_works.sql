SELECT id, updated_date, title, publication_year, cited_by_count,
       CAST(coalesce(len(authorships), 0) AS INTEGER) AS n_authors, n_fetches
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS n_fetches,
             row_number() OVER (PARTITION BY id ORDER BY updated_date DESC) AS rn
      FROM raw_works WHERE id IS NOT NULL) r
WHERE rn = 1
