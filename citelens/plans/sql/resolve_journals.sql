-- A journal is its ISSN, or the only ISSN of its name, or its name.
WITH w AS (SELECT *, CASE WHEN regexp_replace(source_issn_l, '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g') <> '' THEN source_issn_l END AS issn,
                  nullif(lower(regexp_replace(regexp_replace(venue, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS name FROM works),
k AS (SELECT name, min(issn) AS issn FROM w WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT issn) = 1),
j AS (SELECT w.work_id, w.year, w.venue, w.cited_by_count, w.name, coalesce(w.issn, k.issn, w.name) AS journal
      FROM w LEFT JOIN k ON w.name = k.name),
spelt AS (SELECT journal, venue, row_number() OVER (PARTITION BY journal ORDER BY count(*) DESC, venue) AS place
          FROM j WHERE journal IS NOT NULL AND name IS NOT NULL GROUP BY journal, venue)
SELECT j.work_id, j.year, j.venue, j.cited_by_count, j.journal, s.venue AS journal_name,
       CASE WHEN year IS NULL THEN NULL ELSE cited_by_count / (
            CASE WHEN j.journal IS NOT NULL AND count(*) OVER (PARTITION BY j.journal, year) >= 10
                      AND avg(cited_by_count) OVER (PARTITION BY j.journal, year) IS NOT NULL
                 THEN avg(cited_by_count) OVER (PARTITION BY j.journal, year)
                 ELSE avg(cited_by_count) OVER (PARTITION BY year) END + 1e-9) END AS norm_cites
FROM j LEFT JOIN spelt s ON j.journal = s.journal AND s.place = 1
