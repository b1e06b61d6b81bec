-- Objects of whole-file JSON documents: the document itself, or each object element of an array.
WITH d AS (SELECT file_id, body, CASE WHEN json_valid(body) THEN json_type(body) END AS t
           FROM landed_files WHERE suffix(path, '.json') AND NOT suffix(path, '.page.json')),
single AS (SELECT file_id, 0 AS item_no, CAST(body AS JSON) AS j FROM d WHERE t = 'OBJECT'),
arr AS (SELECT file_id, CAST(json_array_length(body) AS BIGINT) AS n, json_extract(body, '$[*]') AS elems FROM d WHERE t = 'ARRAY'),
els AS (SELECT file_id, unnest(range(0, n)) AS item_no, unnest(elems) AS j FROM arr),
items AS (SELECT * FROM single UNION ALL SELECT * FROM els WHERE json_type(j) = 'OBJECT')
SELECT file_id, CAST(item_no AS INTEGER) AS item_no, CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN j->>'$.id' END AS id, CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN j->>'$.title' END AS title,
       CASE WHEN json_type(j, '$.publication_year') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.publication_year') AS INTEGER)
            WHEN json_type(j, '$.publication_year') = 'VARCHAR' AND regexp_full_match(j->>'$.publication_year', '[+-]?[0-9]+')
            THEN TRY_CAST(j->>'$.publication_year' AS INTEGER) END AS publication_year,
       CASE WHEN json_type(j, '$.cited_by_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.cited_by_count') AS INTEGER)
            WHEN json_type(j, '$.cited_by_count') = 'VARCHAR' AND regexp_full_match(j->>'$.cited_by_count', '[+-]?[0-9]+')
            THEN TRY_CAST(j->>'$.cited_by_count' AS INTEGER) END AS cited_by_count,
       CAST(CASE WHEN json_type(j, '$.authorships') = 'ARRAY' THEN json_array_length(j, '$.authorships') ELSE 0 END AS INTEGER) AS n_authors
FROM items
