-- New harvested records, enriched with the CSV count (last line) or else the fallback count (last
-- line, null kept), summarised as population statistics of the non-null counts.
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
), fresh AS (
    SELECT reponame FROM candidates c
    WHERE lang_type = 'OBJECT' AND reponame IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.reponame = c.reponame)
    GROUP BY reponame
), csv AS (
    SELECT Repository AS k, Contributors AS v FROM contributor_counts
    QUALIFY row_number() OVER (PARTITION BY Repository ORDER BY line_no DESC) = 1
), fb AS (
    SELECT owner.login || '/' || name AS k, contributors AS v FROM contributor_fallback
    QUALIFY row_number() OVER (PARTITION BY owner.login || '/' || name ORDER BY line_no DESC) = 1
), vals AS (
    SELECT CASE WHEN csv.k IS NOT NULL THEN csv.v ELSE fb.v END AS v
    FROM fresh r LEFT JOIN csv ON r.reponame = csv.k LEFT JOIN fb ON r.reponame = fb.k
    WHERE csv.k IS NOT NULL OR fb.k IS NOT NULL
)
SELECT CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       var_pop(v) AS variance, stddev_pop(v) AS std_dev, CAST(min(v) AS BIGINT) AS minimum,
       CAST(max(v) AS BIGINT) AS maximum, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
       quantile_cont(v, 0.75) AS q3
FROM vals
HAVING count(v) > 0
