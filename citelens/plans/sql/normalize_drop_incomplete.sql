WITH k AS (SELECT * FROM works WHERE venue IS NOT NULL AND year IS NOT NULL)
SELECT work_id, year, venue, cited_by_count,
       cited_by_count / (
            CASE WHEN count(*) OVER (PARTITION BY venue, year) >= 10
                      AND avg(cited_by_count) OVER (PARTITION BY venue, year) IS NOT NULL
                 THEN avg(cited_by_count) OVER (PARTITION BY venue, year)
                 ELSE avg(cited_by_count) OVER (PARTITION BY year) END + 1e-9) AS norm_cites
FROM k
