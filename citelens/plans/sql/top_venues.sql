WITH v AS (SELECT venue, quantile_cont(norm_cites, 0.5) AS median_norm,
                  quantile_cont(norm_cites, 0.9) AS p90, count(*) AS n_works
           FROM {{scored_works}} s WHERE venue IS NOT NULL GROUP BY venue HAVING count(*) >= 50)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY round(median_norm, 10) DESC NULLS LAST,
                                  round(p90, 10) DESC NULLS LAST, venue) AS INTEGER) AS rank, *
  FROM v) r WHERE rank <= 40
