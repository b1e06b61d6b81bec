WITH pieces AS (SELECT work_id, author_id, unnest(string_split(countries, ';')) AS piece FROM authorships),
stripped AS (SELECT work_id, author_id, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country_code FROM pieces)
SELECT work_id, author_id, country_code FROM stripped WHERE country_code <> ''
