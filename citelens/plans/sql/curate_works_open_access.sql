SELECT id AS work_id, title, publication_year AS year, host_venue.display_name AS venue,
       cited_by_count, open_access.is_oa AS is_oa
FROM raw_works WHERE id IS NOT NULL
