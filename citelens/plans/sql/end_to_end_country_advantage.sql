WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_date DESC) AS rn
                 FROM raw_works WHERE id IS NOT NULL) r WHERE rn = 1),
w AS (SELECT id AS work_id, publication_year AS year,
             coalesce(host_venue.display_name, primary_location.source.display_name) AS venue, cited_by_count
      FROM latest WHERE publication_year IS NOT NULL AND publication_year >= 2018),
s AS (SELECT work_id, cited_by_count / (
             CASE WHEN venue IS NOT NULL AND count(*) OVER (PARTITION BY venue, year) >= 10
                       AND avg(cited_by_count) OVER (PARTITION BY venue, year) IS NOT NULL
                  THEN avg(cited_by_count) OVER (PARTITION BY venue, year)
                  ELSE avg(cited_by_count) OVER (PARTITION BY year) END + 1e-9) AS norm_cites FROM w),
a AS (SELECT id AS work_id,
             unnest(CASE WHEN authorships IS NULL OR len(authorships) = 0 THEN [NULL] ELSE authorships END) AS au
      FROM latest),
c AS (SELECT work_id, coalesce(list_aggr(au.countries, 'string_agg', '; '), '') AS countries FROM a)
SELECT c.countries AS country_code, avg(s.norm_cites) AS country_advantage, count(*) AS n_works
FROM c LEFT JOIN s ON c.work_id = s.work_id
GROUP BY c.countries HAVING count(*) >= 50
