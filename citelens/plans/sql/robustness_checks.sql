-- Trends under three baselines, premiums within team sizes and countries, and top-decile venues.
WITH s AS {{scored_works}},
all_scores AS (SELECT 'mean' AS method, work_id, year, norm_cites FROM s
               UNION ALL SELECT 'median', work_id, year, norm_cites FROM {{scored_by_median}} m
               UNION ALL SELECT 'winsor_mean', work_id, year, norm_cites FROM {{scored_by_winsor_mean}} w),
cells AS (SELECT method, countries, year, avg(norm_cites) AS mean_norm, count(*) AS n
          FROM authorships a JOIN all_scores x ON a.work_id = x.work_id
          WHERE year IS NOT NULL AND countries IS NOT NULL GROUP BY ALL),
kept AS (SELECT method, countries FROM (
           SELECT method, countries, row_number() OVER (PARTITION BY method ORDER BY sum(n) DESC, countries) AS place
           FROM cells WHERE n >= 20 GROUP BY method, countries) r WHERE place <= 12),
trend AS (SELECT method || '|' || countries || '|' || CAST(year AS VARCHAR) AS k, mean_norm, n
          FROM cells SEMI JOIN kept USING (method, countries)),
teams AS (SELECT work_id, count(*) AS team_size, count(DISTINCT countries) > 1 AS abroad
          FROM authorships GROUP BY work_id),
team AS (SELECT CAST(team_size AS VARCHAR) || '|' || CAST(abroad AS VARCHAR) AS k, avg(norm_cites) AS mean_norm,
                quantile_cont(norm_cites, 0.5) AS median_norm, count(*) AS n
         FROM teams LEFT JOIN s ON teams.work_id = s.work_id GROUP BY team_size, abroad),
country AS (SELECT countries || '|' || CAST(is_corresponding AS VARCHAR) AS k, avg(norm_cites) AS mean_norm,
                   quantile_cont(norm_cites, 0.5) AS median_norm, count(*) AS n
            FROM authorships a LEFT JOIN s ON a.work_id = s.work_id
            WHERE is_corresponding IS NOT NULL GROUP BY countries, is_corresponding),
top AS (SELECT venue FROM s WHERE norm_cites >= (SELECT quantile_cont(norm_cites, 0.9) FROM s)),
venue AS (SELECT venue AS k, count(*) AS n_top, count(*) / (SELECT count(*) FROM top) AS share
          FROM top WHERE venue IS NOT NULL GROUP BY venue)
SELECT 'baseline' AS check_name, k AS group_key, 'mean_norm' AS measure, mean_norm AS value FROM trend
UNION ALL SELECT 'baseline', k, 'n', n FROM trend
UNION ALL SELECT 'team_size', k, 'mean_norm', mean_norm FROM team
UNION ALL SELECT 'team_size', k, 'median_norm', median_norm FROM team
UNION ALL SELECT 'team_size', k, 'n', n FROM team
UNION ALL SELECT 'country', k, 'mean_norm', mean_norm FROM country
UNION ALL SELECT 'country', k, 'median_norm', median_norm FROM country
UNION ALL SELECT 'country', k, 'n', n FROM country
UNION ALL SELECT 'tail_venue', k, 'n_top', n_top FROM venue
UNION ALL SELECT 'tail_venue', k, 'share', share FROM venue
