SELECT id, title, publication_year, cited_by_count FROM raw_works
