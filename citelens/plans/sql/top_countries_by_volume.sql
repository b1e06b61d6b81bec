WITH s AS {{scored_works}},
cells AS (SELECT a.countries, s.year, count(*) AS n
          FROM authorships a JOIN s ON a.work_id = s.work_id
          WHERE s.year IS NOT NULL AND a.countries IS NOT NULL GROUP BY a.countries, s.year)
SELECT countries AS country_code, sum(n)::BIGINT AS total_n FROM cells WHERE n >= 20
GROUP BY countries ORDER BY total_n DESC, country_code LIMIT 12
