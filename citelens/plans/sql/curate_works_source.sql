SELECT id AS work_id, title, publication_year, cited_by_count,
       primary_location.source.id AS source_id, primary_location.source.display_name AS source_display_name,
       primary_location.source.type AS source_type, primary_location.source.issn_l AS source_issn_l
FROM raw_works WHERE id IS NOT NULL
