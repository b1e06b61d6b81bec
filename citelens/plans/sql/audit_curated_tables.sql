-- Repeated, conflicting, incomplete and unmatched rows of the curated tables, one check a row.
WITH w AS (SELECT *, count(*) OVER (PARTITION BY venue, year) AS group_rows,
                  avg(cited_by_count) OVER (PARTITION BY venue, year) AS group_mean FROM works),
dw AS (SELECT DISTINCT * FROM works),
da AS (SELECT DISTINCT * FROM authorships)
SELECT 'works_rows' AS check_name, count(*) AS n FROM works
UNION ALL SELECT 'works_no_venue', count(*) FROM works WHERE venue IS NULL
UNION ALL SELECT 'works_no_year', count(*) FROM works WHERE year IS NULL
UNION ALL SELECT 'works_no_citations', count(*) FROM works WHERE cited_by_count IS NULL
UNION ALL SELECT 'works_repeated', (SELECT count(*) FROM works) - (SELECT count(*) FROM dw)
UNION ALL SELECT 'works_year_baseline', count(*) FROM w
          WHERE year IS NOT NULL AND (venue IS NULL OR group_rows < 10 OR group_mean IS NULL)
UNION ALL SELECT 'works_conflicting', count(*) FROM (SELECT work_id FROM dw GROUP BY work_id HAVING count(*) > 1)
UNION ALL SELECT 'works_no_authorships', count(DISTINCT work_id) FROM works
          WHERE work_id NOT IN (SELECT work_id FROM authorships)
UNION ALL SELECT 'authorships_rows', count(*) FROM authorships
UNION ALL SELECT 'authorships_no_country', count(*) FROM authorships WHERE countries = ''
UNION ALL SELECT 'authorships_repeated', (SELECT count(*) FROM authorships) - (SELECT count(*) FROM da)
UNION ALL SELECT 'authorships_orphan', count(*) FROM authorships
          WHERE work_id NOT IN (SELECT work_id FROM works)
