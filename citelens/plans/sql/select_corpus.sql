SELECT id, title, publication_year, cited_by_count, updated_date,
       CAST(coalesce(len(authorships), 0) AS INTEGER) AS n_authors,
       primary_location.source.display_name AS venue_name, open_access.is_oa AS is_oa
FROM raw_works
WHERE type_crossref = 'journal-article' AND publication_date >= DATE '2018-01-01'
  AND len(list_filter(concepts, lambda c: regexp_extract(c.id, '[^/]*$') = 'C9100017')) > 0
