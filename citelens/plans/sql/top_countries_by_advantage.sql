WITH s AS {{scored_works}},
c AS (SELECT a.countries AS country_code, avg(s.norm_cites) AS country_advantage, count(*) AS n_works
      FROM authorships a LEFT JOIN s ON a.work_id = s.work_id
      WHERE a.countries IS NOT NULL GROUP BY a.countries HAVING count(*) >= 50)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY round(country_advantage, 10) DESC NULLS LAST, country_code) AS INTEGER) AS rank, *
  FROM c) r WHERE rank <= 30
