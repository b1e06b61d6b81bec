-- The ten metric tables over works from 2018 on, as one long table.
WITH s AS {{scored_recent}},
t AS (SELECT year, quantile_cont(norm_cites, 0.9) AS t FROM s GROUP BY year),
f AS (SELECT s.work_id, s.year, s.venue, s.norm_cites, coalesce(s.norm_cites >= t.t, false) AS top
      FROM s LEFT JOIN t ON s.year = t.year),
p AS (SELECT a.work_id, a.author_pos, a.is_corresponding, a.countries, a.institution_names,
             f.year, f.norm_cites, f.top
      FROM authorships a LEFT JOIN f ON a.work_id = f.work_id),
ca AS (SELECT countries AS k, avg(norm_cites) AS v1, count(*) AS v2 FROM p
       WHERE countries IS NOT NULL GROUP BY countries HAVING count(*) >= 50),
cells AS (SELECT countries, year, count(*) AS n, avg(CAST(top AS INTEGER)) AS share FROM p GROUP BY countries, year),
cs AS (SELECT countries AS k, avg(share) FILTER (WHERE year IS NOT NULL) AS v1, sum(n) AS v2 FROM cells
       WHERE countries IS NOT NULL GROUP BY countries
       HAVING sum(n) >= 50 AND count(*) FILTER (WHERE year IS NOT NULL) > 0),
ty AS (SELECT countries, year, avg(norm_cites) AS mean_norm, count(*) AS n FROM p
       WHERE year IS NOT NULL AND countries IS NOT NULL GROUP BY countries, year),
keep AS (SELECT countries FROM ty WHERE n >= 20 GROUP BY countries ORDER BY sum(n) DESC, countries LIMIT 12),
ct AS (SELECT countries || '|' || CAST(year AS VARCHAR) AS k, mean_norm AS v1, n AS v2 FROM ty
       WHERE countries IN (SELECT countries FROM keep)),
pieces AS (SELECT norm_cites, unnest(string_split(institution_names, ';')) AS piece FROM p),
m AS (SELECT norm_cites, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name FROM pieces),
inst AS (SELECT name AS k, quantile_cont(norm_cites, 0.5) AS v1, quantile_cont(norm_cites, 0.9) AS v2,
                count(*) AS v3 FROM m WHERE name <> '' GROUP BY name HAVING count(*) >= 50),
ape AS (SELECT author_pos AS k, avg(norm_cites) AS v1, quantile_cont(norm_cites, 0.5) AS v2, count(*) AS v3
        FROM p WHERE author_pos IS NOT NULL GROUP BY author_pos),
cap AS (SELECT CASE WHEN is_corresponding THEN 'true' ELSE 'false' END AS k, avg(norm_cites) AS v1,
               quantile_cont(norm_cites, 0.5) AS v2, count(*) AS v3
        FROM p WHERE is_corresponding IS NOT NULL GROUP BY is_corresponding),
teams AS (SELECT work_id, count(*) AS team_size, count(DISTINCT countries) AS n_countries
          FROM authorships GROUP BY work_id),
tp AS (SELECT teams.team_size, teams.n_countries, f.norm_cites FROM teams LEFT JOIN f ON teams.work_id = f.work_id),
tsc AS (SELECT CAST(team_size AS VARCHAR) AS k, quantile_cont(norm_cites, 0.5) AS v1, avg(norm_cites) AS v2,
               count(*) AS v3 FROM tp WHERE team_size <= 50 GROUP BY team_size),
ip AS (SELECT CASE WHEN n_countries > 1 THEN 'true' ELSE 'false' END AS k, avg(norm_cites) AS v1,
              quantile_cont(norm_cites, 0.5) AS v2, count(*) AS v3 FROM tp GROUP BY n_countries > 1),
vr AS (SELECT venue AS k, quantile_cont(norm_cites, 0.5) AS v1, quantile_cont(norm_cites, 0.9) AS v2,
              count(*) AS v3 FROM f WHERE venue IS NOT NULL GROUP BY venue HAVING count(*) >= 50),
gy AS (SELECT CAST(year AS VARCHAR) AS k, avg(norm_cites) AS v1, quantile_cont(norm_cites, 0.5) AS v2,
              count(*) AS v3 FROM f GROUP BY year)
SELECT 'country_advantage' AS table_name, k AS group_key, 'country_advantage' AS measure, CAST(v1 AS DOUBLE) AS value FROM ca
UNION ALL SELECT 'country_advantage', k, 'n_works', v2 FROM ca
UNION ALL SELECT 'country_top_decile_share', k, 'avg_share_top10', v1 FROM cs
UNION ALL SELECT 'country_top_decile_share', k, 'n_works', v2 FROM cs
UNION ALL SELECT 'country_trend', k, 'mean_norm', v1 FROM ct
UNION ALL SELECT 'country_trend', k, 'n', v2 FROM ct
UNION ALL SELECT 'institution_scores', k, 'institution_median_norm', v1 FROM inst
UNION ALL SELECT 'institution_scores', k, 'p90', v2 FROM inst
UNION ALL SELECT 'institution_scores', k, 'n_works', v3 FROM inst
UNION ALL SELECT 'author_position_effect', k, 'mean_norm', v1 FROM ape
UNION ALL SELECT 'author_position_effect', k, 'median_norm', v2 FROM ape
UNION ALL SELECT 'author_position_effect', k, 'n', v3 FROM ape
UNION ALL SELECT 'corresponding_author_premium', k, 'mean_norm', v1 FROM cap
UNION ALL SELECT 'corresponding_author_premium', k, 'median_norm', v2 FROM cap
UNION ALL SELECT 'corresponding_author_premium', k, 'n', v3 FROM cap
UNION ALL SELECT 'team_size_curve', k, 'median_norm', v1 FROM tsc
UNION ALL SELECT 'team_size_curve', k, 'mean_norm', v2 FROM tsc
UNION ALL SELECT 'team_size_curve', k, 'n', v3 FROM tsc
UNION ALL SELECT 'international_premium', k, 'mean_norm', v1 FROM ip
UNION ALL SELECT 'international_premium', k, 'median_norm', v2 FROM ip
UNION ALL SELECT 'international_premium', k, 'n', v3 FROM ip
UNION ALL SELECT 'venue_rank', k, 'median_norm', v1 FROM vr
UNION ALL SELECT 'venue_rank', k, 'p90', v2 FROM vr
UNION ALL SELECT 'venue_rank', k, 'n_works', v3 FROM vr
UNION ALL SELECT 'global_year_trend', k, 'mean_norm', v1 FROM gy
UNION ALL SELECT 'global_year_trend', k, 'median_norm', v2 FROM gy
UNION ALL SELECT 'global_year_trend', k, 'n', v3 FROM gy
