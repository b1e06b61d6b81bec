WITH s AS {{scored_works}},
pieces AS (SELECT work_id, unnest(string_split(countries, ';')) AS piece FROM authorships),
codes AS (SELECT work_id, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS code FROM pieces)
SELECT c.code AS country_code, avg(s.norm_cites) AS country_advantage, count(*) AS n_works
FROM codes c LEFT JOIN s ON c.work_id = s.work_id
WHERE c.code <> '' GROUP BY c.code HAVING count(*) >= 50
