WITH pieces AS (SELECT work_id, unnest(string_split(institution_names, ';')) AS piece FROM authorships),
stripped AS (SELECT work_id, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS institution_name FROM pieces)
SELECT work_id, institution_name FROM stripped WHERE institution_name <> ''
