-- The chart tables cut from the metric suite over works from 2018 on, as one long table.
WITH s AS {{scored_recent}},
t AS (SELECT year, quantile_cont(norm_cites, 0.9) AS t FROM s GROUP BY year),
f AS (SELECT s.work_id, s.year, s.venue, s.norm_cites, coalesce(s.norm_cites >= t.t, false) AS top
      FROM s LEFT JOIN t ON s.year = t.year),
p AS (SELECT a.work_id, a.author_pos, a.is_corresponding, a.countries, a.institution_names,
             f.year, f.norm_cites, f.top
      FROM authorships a LEFT JOIN f ON a.work_id = f.work_id),
ca AS (SELECT countries AS c, avg(norm_cites) AS v, count(*) AS n FROM p
       WHERE countries IS NOT NULL GROUP BY countries HAVING count(*) >= 50),
car AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY round(v, 10) DESC NULLS LAST, c) AS rank, * FROM ca) x
        WHERE rank <= 30),
cells AS (SELECT countries, year, count(*) AS n, avg(CAST(top AS INTEGER)) AS share FROM p GROUP BY countries, year),
cs AS (SELECT countries AS c, avg(share) FILTER (WHERE year IS NOT NULL) AS v, sum(n) AS n FROM cells
       WHERE countries IS NOT NULL GROUP BY countries
       HAVING sum(n) >= 50 AND count(*) FILTER (WHERE year IS NOT NULL) > 0),
csr AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY round(v, 10) DESC NULLS LAST, c) AS rank, * FROM cs) x
        WHERE rank <= 30),
ty AS (SELECT countries, year, avg(norm_cites) AS mean_norm, count(*) AS n FROM p
       WHERE year IS NOT NULL AND countries IS NOT NULL GROUP BY countries, year),
keep AS (SELECT countries FROM ty WHERE n >= 20 GROUP BY countries ORDER BY sum(n) DESC, countries LIMIT 12),
ct AS (SELECT countries || '|' || CAST(year AS VARCHAR) AS k, mean_norm, n FROM ty
       WHERE countries IN (SELECT countries FROM keep)),
x AS (SELECT norm_cites AS x FROM f WHERE norm_cites IS NOT NULL AND isfinite(norm_cites) AND norm_cites <= 5.0),
hb AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS c FROM x),
hc AS (SELECT CAST(least(floor((x - lo) / (hi - lo) * 80), 79) AS INTEGER) AS bin, count(*) AS n FROM x, hb GROUP BY 1),
hist AS (SELECT CAST(r.range AS INTEGER) AS bin, lo + r.range * ((hi - lo) / 80) AS bin_lo,
                lo + (r.range + 1) * ((hi - lo) / 80) AS bin_hi, coalesce(hc.n, 0) AS n
         FROM range(80) r CROSS JOIN hb LEFT JOIN hc ON r.range = hc.bin WHERE hb.c > 0),
teams AS (SELECT work_id, count(*) AS team_size, count(DISTINCT countries) AS n_countries
          FROM authorships GROUP BY work_id),
tp AS (SELECT teams.team_size, teams.n_countries, f.norm_cites FROM teams LEFT JOIN f ON teams.work_id = f.work_id),
tsc AS (SELECT CAST(team_size AS VARCHAR) AS k, quantile_cont(norm_cites, 0.5) AS med, avg(norm_cites) AS mean,
               count(*) AS n FROM tp WHERE team_size <= 50 GROUP BY team_size),
gy AS (SELECT CAST(year AS VARCHAR) AS k, avg(norm_cites) AS mean, quantile_cont(norm_cites, 0.5) AS med,
              count(*) AS n FROM f GROUP BY year),
ip AS (SELECT CASE WHEN n_countries > 1 THEN 'International' ELSE 'Single-country' END AS g, avg(norm_cites) AS mean,
              quantile_cont(norm_cites, 0.5) AS med, count(*) AS n FROM tp GROUP BY n_countries > 1),
cp AS (SELECT CASE WHEN is_corresponding THEN 'Corresponding' ELSE 'Not-corresponding' END AS g, avg(norm_cites) AS mean,
              quantile_cont(norm_cites, 0.5) AS med, count(*) AS n
       FROM p WHERE is_corresponding IS NOT NULL GROUP BY is_corresponding),
ape AS (SELECT author_pos, avg(norm_cites) AS mean, quantile_cont(norm_cites, 0.5) AS med, count(*) AS n
        FROM p WHERE author_pos IS NOT NULL GROUP BY author_pos),
apo AS (SELECT CASE WHEN bool_and(author_pos IN ('first', 'middle', 'last')) OVER ()
                    THEN CASE author_pos WHEN 'first' THEN 1 WHEN 'middle' THEN 2 ELSE 3 END
                    ELSE row_number() OVER (ORDER BY round(mean, 10) DESC NULLS LAST, author_pos) END AS ord, *
        FROM ape),
vr AS (SELECT venue, quantile_cont(norm_cites, 0.5) AS med, quantile_cont(norm_cites, 0.9) AS p90, count(*) AS n
       FROM f WHERE venue IS NOT NULL GROUP BY venue HAVING count(*) >= 50),
vrr AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY round(med, 10) DESC NULLS LAST, round(p90, 10) DESC NULLS LAST,
                                                  venue) AS rank, * FROM vr) x WHERE rank <= 40),
pieces AS (SELECT norm_cites, unnest(string_split(institution_names, ';')) AS piece FROM p),
m AS (SELECT norm_cites, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name FROM pieces),
inst AS (SELECT name, quantile_cont(norm_cites, 0.5) AS med, quantile_cont(norm_cites, 0.9) AS p90,
                count(*) AS n FROM m WHERE name <> '' GROUP BY name HAVING count(*) >= 50),
ir AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY round(med, 10) DESC NULLS LAST, round(p90, 10) DESC NULLS LAST,
                                                name) AS rank, * FROM inst) x WHERE rank <= 200)
SELECT 'country_advantage_bar' AS table_name, CAST(rank AS VARCHAR) || '|' || c AS group_key, 'country_advantage' AS measure,
       v AS value FROM car
UNION ALL SELECT 'country_advantage_bar', CAST(rank AS VARCHAR) || '|' || c, 'n_works', n FROM car
UNION ALL SELECT 'country_top_decile_bar', CAST(rank AS VARCHAR) || '|' || c, 'avg_share_top10', v FROM csr
UNION ALL SELECT 'country_top_decile_bar', CAST(rank AS VARCHAR) || '|' || c, 'n_works', n FROM csr
UNION ALL SELECT 'country_trend', k, 'mean_norm', mean_norm FROM ct
UNION ALL SELECT 'country_trend', k, 'n', n FROM ct
UNION ALL SELECT 'norm_hist', CAST(bin AS VARCHAR), 'bin_lo', bin_lo FROM hist
UNION ALL SELECT 'norm_hist', CAST(bin AS VARCHAR), 'bin_hi', bin_hi FROM hist
UNION ALL SELECT 'norm_hist', CAST(bin AS VARCHAR), 'n', n FROM hist
UNION ALL SELECT 'team_size_curve', k, 'median_norm', med FROM tsc
UNION ALL SELECT 'team_size_curve', k, 'mean_norm', mean FROM tsc
UNION ALL SELECT 'team_size_curve', k, 'n', n FROM tsc
UNION ALL SELECT 'global_year_trend', k, 'mean_norm', mean FROM gy
UNION ALL SELECT 'global_year_trend', k, 'median_norm', med FROM gy
UNION ALL SELECT 'global_year_trend', k, 'n', n FROM gy
UNION ALL SELECT 'international_premium', g, 'mean_norm', mean FROM ip
UNION ALL SELECT 'international_premium', g, 'median_norm', med FROM ip
UNION ALL SELECT 'international_premium', g, 'n', n FROM ip
UNION ALL SELECT 'corresponding_author_premium', g, 'mean_norm', mean FROM cp
UNION ALL SELECT 'corresponding_author_premium', g, 'median_norm', med FROM cp
UNION ALL SELECT 'corresponding_author_premium', g, 'n', n FROM cp
UNION ALL SELECT 'author_position_effect', author_pos, 'ord', ord FROM apo
UNION ALL SELECT 'author_position_effect', author_pos, 'mean_norm', mean FROM apo
UNION ALL SELECT 'author_position_effect', author_pos, 'median_norm', med FROM apo
UNION ALL SELECT 'author_position_effect', author_pos, 'n', n FROM apo
UNION ALL SELECT 'venue_rank', CAST(rank AS VARCHAR) || '|' || venue, 'median_norm', med FROM vrr
UNION ALL SELECT 'venue_rank', CAST(rank AS VARCHAR) || '|' || venue, 'p90', p90 FROM vrr
UNION ALL SELECT 'venue_rank', CAST(rank AS VARCHAR) || '|' || venue, 'n_works', n FROM vrr
UNION ALL SELECT 'institution_top200', CAST(rank AS VARCHAR) || '|' || name, 'institution_median_norm', med FROM ir
UNION ALL SELECT 'institution_top200', CAST(rank AS VARCHAR) || '|' || name, 'p90', p90 FROM ir
UNION ALL SELECT 'institution_top200', CAST(rank AS VARCHAR) || '|' || name, 'n_works', n FROM ir
