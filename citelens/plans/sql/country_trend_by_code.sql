WITH s AS {{scored_works}},
pieces AS (SELECT work_id, unnest(string_split(countries, ';')) AS piece FROM authorships),
codes AS (SELECT work_id, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS code FROM pieces),
cells AS (SELECT c.code, s.year, avg(s.norm_cites) AS mean_norm, count(*) AS n
          FROM codes c JOIN s ON c.work_id = s.work_id
          WHERE c.code <> '' AND s.year IS NOT NULL GROUP BY c.code, s.year),
keep AS (SELECT code FROM cells WHERE n >= 20 GROUP BY code ORDER BY sum(n) DESC, code LIMIT 12)
SELECT code AS country_code, year, mean_norm, n FROM cells WHERE code IN (SELECT code FROM keep)
