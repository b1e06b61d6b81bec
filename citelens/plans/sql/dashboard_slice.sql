-- Works from max(min year, 2018) to the last year, any venue, scored within the slice.
WITH b AS (SELECT greatest(min(year), 2018) AS lo, max(year) AS hi FROM works WHERE year IS NOT NULL),
w AS (SELECT works.* FROM works, b WHERE year IS NOT NULL AND year BETWEEN b.lo AND b.hi),
s AS (SELECT work_id, cited_by_count, cited_by_count / (
             CASE WHEN venue IS NOT NULL AND count(*) OVER (PARTITION BY venue, year) >= 10
                       AND avg(cited_by_count) OVER (PARTITION BY venue, year) IS NOT NULL
                  THEN avg(cited_by_count) OVER (PARTITION BY venue, year)
                  ELSE avg(cited_by_count) OVER (PARTITION BY year) END + 1e-9) AS norm_cites FROM w),
kpi AS (SELECT count(*) AS papers, round_even(avg(cited_by_count), 2) AS avg_cites,
               round_even(avg(norm_cites), 3) AS avg_norm FROM s),
ca AS (SELECT a.countries AS country_code, avg(s.norm_cites) AS adv, count(*) AS n
       FROM authorships a LEFT JOIN s ON a.work_id = s.work_id
       WHERE a.countries IS NOT NULL GROUP BY a.countries HAVING count(*) >= 50),
car AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY round(adv, 10) DESC NULLS LAST, country_code) AS rank, *
                       FROM ca) r WHERE rank <= 30),
pieces AS (SELECT work_id, unnest(string_split(institution_names, ';')) AS piece FROM authorships),
m AS (SELECT work_id, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name FROM pieces),
inst AS (SELECT m.name, quantile_cont(s.norm_cites, 0.5) AS med, quantile_cont(s.norm_cites, 0.9) AS p90,
                count(*) AS n FROM m LEFT JOIN s ON m.work_id = s.work_id
         WHERE m.name <> '' GROUP BY m.name HAVING count(*) >= 50),
ir AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY round(med, 10) DESC NULLS LAST, round(p90, 10) DESC NULLS LAST,
                                                name) AS rank, * FROM inst) r WHERE rank <= 50)
SELECT 'kpi' AS table_name, '' AS group_key, 'papers' AS measure, CAST(papers AS DOUBLE) AS value FROM kpi
UNION ALL SELECT 'kpi', '', 'avg_cites', avg_cites FROM kpi
UNION ALL SELECT 'kpi', '', 'avg_norm', avg_norm FROM kpi
UNION ALL SELECT 'country', CAST(rank AS VARCHAR) || '|' || country_code, 'country_advantage', adv FROM car
UNION ALL SELECT 'country', CAST(rank AS VARCHAR) || '|' || country_code, 'n_works', n FROM car
UNION ALL SELECT 'institution', CAST(rank AS VARCHAR) || '|' || name, 'institution_median_norm', med FROM ir
UNION ALL SELECT 'institution', CAST(rank AS VARCHAR) || '|' || name, 'p90', p90 FROM ir
UNION ALL SELECT 'institution', CAST(rank AS VARCHAR) || '|' || name, 'n_works', n FROM ir
