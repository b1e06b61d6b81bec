-- One row per object in the results of each saved API page, with the page's count and cursor.
WITH d AS (SELECT file_id, CAST(body AS JSON) AS p FROM landed_files
           WHERE suffix(path, '.page.json') AND json_valid(body)),
r AS (SELECT file_id, TRY_CAST(json_extract(p, '$.meta.count') AS BIGINT) AS page_count,
             CASE WHEN json_type(p, '$.meta.next_cursor') = 'VARCHAR' THEN p->>'$.meta.next_cursor' END AS next_cursor,
             CAST(json_array_length(p, '$.results') AS BIGINT) AS n, json_extract(p, '$.results[*]') AS elems
      FROM d WHERE json_type(p, '$.results') = 'ARRAY'),
els AS (SELECT file_id, page_count, next_cursor, unnest(range(0, n)) AS result_no, unnest(elems) AS j FROM r)
SELECT file_id, CAST(result_no AS INTEGER) AS result_no, page_count, next_cursor, CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN j->>'$.id' END AS id, CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN j->>'$.title' END AS title,
       CASE WHEN json_type(j, '$.publication_year') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.publication_year') AS INTEGER)
            WHEN json_type(j, '$.publication_year') = 'VARCHAR' AND regexp_full_match(j->>'$.publication_year', '[+-]?[0-9]+')
            THEN TRY_CAST(j->>'$.publication_year' AS INTEGER) END AS publication_year,
       CASE WHEN json_type(j, '$.cited_by_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.cited_by_count') AS INTEGER)
            WHEN json_type(j, '$.cited_by_count') = 'VARCHAR' AND regexp_full_match(j->>'$.cited_by_count', '[+-]?[0-9]+')
            THEN TRY_CAST(j->>'$.cited_by_count' AS INTEGER) END AS cited_by_count
FROM els WHERE json_type(j) = 'OBJECT'
