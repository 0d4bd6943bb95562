-- One row per node of each successful landed search page; copies of a page count once.
WITH pages AS (
    SELECT DISTINCT landed_id, page, body FROM search_pages
), ok AS (
    SELECT landed_id, page, json_extract(body, '$.data.search.edges[*]') AS edges
    FROM pages
    WHERE coalesce(json_array_length(json_extract(body, '$.errors')), 0) = 0
      AND json_type(json_extract(body, '$.data.search')) = 'OBJECT'
), edges AS (
    SELECT landed_id, page, unnest(edges) AS edge, generate_subscripts(edges, 1) - 1 AS edge_index FROM ok
)
SELECT landed_id, page, CAST(edge_index AS INTEGER) AS edge_index,
       json_extract_string(edge, '$.node.owner.login') || '/' || json_extract_string(edge, '$.node.name') AS reponame,
       json_extract_string(edge, '$.node.owner.login') AS owner_login,
       json_extract_string(edge, '$.node.name') AS name,
       json_extract_string(edge, '$.node.primaryLanguage.name') AS primary_language,
       try_strptime(json_extract_string(edge, '$.node.createdAt'),
                    ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) AS created_at,
       TRY_CAST(json_extract_string(edge, '$.node.stargazerCount') AS BIGINT) AS stargazerCount,
       TRY_CAST(json_extract_string(edge, '$.node.issues.totalCount') AS BIGINT) AS issues,
       CAST(coalesce(json_array_length(json_extract(edge, '$.node.languages.nodes')), 0) AS INTEGER) AS language_count
FROM edges
