SELECT venue, year, count(*) AS n_rows, avg(cited_by_count) AS venue_mean,
       sum(sum(cited_by_count)) OVER (PARTITION BY year) / sum(count(cited_by_count)) OVER (PARTITION BY year) AS year_mean,
       venue IS NOT NULL AND count(*) >= 10 AND count(cited_by_count) > 0 AS qualifies,
       CASE WHEN venue IS NOT NULL AND count(*) >= 10 AND count(cited_by_count) > 0 THEN avg(cited_by_count)
            ELSE sum(sum(cited_by_count)) OVER (PARTITION BY year) / sum(count(cited_by_count)) OVER (PARTITION BY year)
       END AS baseline
FROM works WHERE year IS NOT NULL GROUP BY venue, year
