SELECT id AS work_id, title, publication_year AS year,
       coalesce(host_venue.display_name, primary_location.source.display_name) AS venue,
       cited_by_count, primary_location.source.issn_l AS source_issn_l
FROM raw_works WHERE id IS NOT NULL
