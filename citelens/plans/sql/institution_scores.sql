WITH s AS {{scored_works}},
pieces AS (SELECT work_id, unnest(string_split(institution_names, ';')) AS piece FROM authorships),
m AS (SELECT work_id, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name FROM pieces)
SELECT m.name AS institution_name, quantile_cont(s.norm_cites, 0.5) AS institution_median_norm,
       quantile_cont(s.norm_cites, 0.9) AS p90, count(*) AS n_works
FROM m LEFT JOIN s ON m.work_id = s.work_id
WHERE m.name <> '' GROUP BY m.name HAVING count(*) >= 50
