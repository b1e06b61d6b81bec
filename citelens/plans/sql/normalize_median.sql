SELECT work_id, year, venue, cited_by_count,
       CASE WHEN year IS NULL THEN NULL
            ELSE cited_by_count / (
                 CASE WHEN venue IS NOT NULL
                           AND count(*) OVER (PARTITION BY venue, year) >= 10
                           AND median(cited_by_count) OVER (PARTITION BY venue, year) IS NOT NULL
                      THEN median(cited_by_count) OVER (PARTITION BY venue, year)
                      ELSE avg(cited_by_count) OVER (PARTITION BY year) END + 1e-9) END AS norm_cites
FROM works
