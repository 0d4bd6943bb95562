-- New records: nodes of successful pages with a primary language whose key is not in the
-- trimmed ledger, one per key from its first copy (lowest landed_id, then edge position).
WITH pages AS (
    SELECT DISTINCT landed_id, page, body FROM search_pages
), ok AS (
    SELECT landed_id, json_extract(body, '$.data.search.edges[*]') AS edges
    FROM pages
    WHERE coalesce(json_array_length(json_extract(body, '$.errors')), 0) = 0
      AND json_type(json_extract(body, '$.data.search')) = 'OBJECT'
), edges AS (
    SELECT landed_id, unnest(edges) AS edge, generate_subscripts(edges, 1) - 1 AS edge_index FROM ok
), candidates AS (
    SELECT json_extract_string(edge, '$.node.owner.login') || '/' || json_extract_string(edge, '$.node.name') AS reponame,
           landed_id, CAST(edge_index AS INTEGER) AS edge_index,
           TRY_CAST(json_extract_string(edge, '$.node.stargazerCount') AS BIGINT) AS stargazerCount,
           try_strptime(json_extract_string(edge, '$.node.createdAt'),
                        ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) AS created_at,
           json_extract_string(edge, '$.node.primaryLanguage.name') AS primary_language,
           CAST(coalesce(json_array_length(json_extract(edge, '$.node.languages.nodes')), 0) AS INTEGER) AS language_count,
           json_type(json_extract(edge, '$.node.primaryLanguage')) AS lang_type
    FROM edges
), ledger AS (
    SELECT DISTINCT trim(line, chr(32) || chr(9) || chr(13) || chr(10)) AS reponame FROM seen_keys
)
SELECT reponame, landed_id, edge_index, stargazerCount, created_at, primary_language, language_count
FROM candidates c
WHERE lang_type = 'OBJECT' AND reponame IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.reponame = c.reponame)
QUALIFY row_number() OVER (PARTITION BY reponame ORDER BY landed_id, edge_index) = 1
