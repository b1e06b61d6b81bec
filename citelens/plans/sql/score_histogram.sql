WITH x AS (SELECT norm_cites AS x FROM {{scored_works}} s
           WHERE norm_cites IS NOT NULL AND isfinite(norm_cites) AND norm_cites <= 5.0),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
             count(*) AS c FROM x),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(80)),
cnt AS (SELECT CAST(least(floor((x - lo) / (hi - lo) * 80), 79) AS INTEGER) AS bin, count(*) AS n
        FROM x, b GROUP BY 1)
SELECT bins.bin, lo + bins.bin * ((hi - lo) / 80) AS bin_lo,
       lo + (bins.bin + 1) * ((hi - lo) / 80) AS bin_hi, coalesce(cnt.n, 0) AS n
FROM bins CROSS JOIN b LEFT JOIN cnt ON bins.bin = cnt.bin
WHERE b.c > 0
