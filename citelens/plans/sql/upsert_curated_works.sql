WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_date DESC) AS rn
                 FROM raw_works WHERE id IS NOT NULL) r WHERE rn = 1)
SELECT id AS work_id, title, publication_year AS year,
       coalesce(host_venue.display_name, primary_location.source.display_name) AS venue,
       cited_by_count, primary_location.source.issn_l AS source_issn_l
FROM latest
UNION ALL
SELECT * FROM works WHERE work_id NOT IN (SELECT id FROM latest)
