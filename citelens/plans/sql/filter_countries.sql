WITH s AS {{scored_works}},
cells AS (SELECT a.countries, s.year, avg(s.norm_cites) AS mean_norm, count(*) AS n
          FROM authorships a JOIN s ON a.work_id = s.work_id
          WHERE s.year IS NOT NULL AND a.countries IS NOT NULL GROUP BY a.countries, s.year),
keep AS (SELECT countries FROM cells WHERE n >= 20 GROUP BY countries
         ORDER BY sum(n) DESC, countries LIMIT 12)
SELECT countries AS country_code, year, mean_norm, n FROM cells
WHERE countries IN (SELECT countries FROM keep) AND countries IN ('CN', 'US', 'DE')
