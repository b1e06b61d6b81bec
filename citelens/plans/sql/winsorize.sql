WITH b AS (
  SELECT venue, year,
         quantile_cont(cited_by_count, 0.01) AS lo, quantile_cont(cited_by_count, 0.99) AS hi
  FROM works WHERE venue IS NOT NULL AND year IS NOT NULL GROUP BY venue, year)
SELECT w.work_id, w.venue, w.year, w.cited_by_count,
       CASE WHEN w.cited_by_count IS NULL THEN NULL
            ELSE least(greatest(w.cited_by_count::DOUBLE, b.lo), b.hi) END AS clipped
FROM works w JOIN b ON w.venue = b.venue AND w.year = b.year
