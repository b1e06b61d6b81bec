SELECT work_id, count(*) AS team_size, count(DISTINCT countries) AS n_countries
FROM authorships GROUP BY work_id
