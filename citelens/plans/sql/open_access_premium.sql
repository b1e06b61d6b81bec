-- Scores of open-access and other works, by the latest fetched version of each record.
WITH s AS {{scored_works}},
latest AS (SELECT id, is_oa FROM (
             SELECT id, open_access.is_oa AS is_oa,
                    row_number() OVER (PARTITION BY id ORDER BY updated_date DESC) AS place
             FROM raw_works WHERE id IS NOT NULL) r WHERE place = 1 AND is_oa IS NOT NULL)
SELECT is_oa, avg(norm_cites) AS mean_norm, quantile_cont(norm_cites, 0.5) AS median_norm, count(*) AS n
FROM latest LEFT JOIN s ON latest.id = s.work_id GROUP BY is_oa
