WITH g AS (
  SELECT venue, year, count(*) AS n,
         quantile_cont(cited_by_count, 0.01) AS lo, quantile_cont(cited_by_count, 0.99) AS hi
  FROM works WHERE venue IS NOT NULL AND year IS NOT NULL GROUP BY venue, year),
wm AS (
  SELECT w.venue, w.year,
         avg(CASE WHEN w.cited_by_count IS NOT NULL
                  THEN least(greatest(w.cited_by_count::DOUBLE, g.lo), g.hi) END) AS m
  FROM works w JOIN g ON w.venue = g.venue AND w.year = g.year
  WHERE g.n >= 10 GROUP BY w.venue, w.year),
ym AS (SELECT year, avg(cited_by_count) AS m FROM works WHERE year IS NOT NULL GROUP BY year)
SELECT w.work_id, w.year, w.venue, w.cited_by_count,
       w.cited_by_count / (coalesce(wm.m, ym.m) + 1e-9) AS norm_cites
FROM works w LEFT JOIN wm ON w.venue = wm.venue AND w.year = wm.year
             LEFT JOIN ym ON w.year = ym.year
