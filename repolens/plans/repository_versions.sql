-- One row per change of a repository's record across landed search pages, with the time it was valid.
WITH pages AS (
    SELECT DISTINCT landed_id, landed_at, body FROM search_pages
), edges AS (
    SELECT landed_id, landed_at, unnest(edges) AS edge, generate_subscripts(edges, 1) - 1 AS edge_index
    FROM (SELECT *, json_extract(body, '$.data.search.edges[*]') AS edges FROM pages)
    WHERE coalesce(json_array_length(json_extract(body, '$.errors')), 0) = 0
      AND json_type(json_extract(body, '$.data.search')) = 'OBJECT'
), copies AS (
    SELECT landed_id, landed_at, edge_index, json_transform(json_extract(edge, '$.node'), '{
        "owner": {"login": "VARCHAR", "url": "VARCHAR"}, "name": "VARCHAR", "description": "VARCHAR",
        "stargazerCount": "BIGINT", "forkCount": "BIGINT", "createdAt": "VARCHAR", "updatedAt": "VARCHAR",
        "pushedAt": "VARCHAR", "diskUsage": "BIGINT", "licenseInfo": {"name": "VARCHAR"},
        "primaryLanguage": {"name": "VARCHAR"}, "languages": {"nodes": [{"name": "VARCHAR"}]},
        "isArchived": "BOOLEAN", "isEmpty": "BOOLEAN", "isFork": "BOOLEAN", "isInOrganization": "BOOLEAN",
        "isPrivate": "BOOLEAN", "isTemplate": "BOOLEAN", "hasIssuesEnabled": "BOOLEAN", "hasWikiEnabled": "BOOLEAN",
        "hasProjectsEnabled": "BOOLEAN", "hasSponsorshipsEnabled": "BOOLEAN", "mergeCommitAllowed": "BOOLEAN",
        "viewerCanSubscribe": "BOOLEAN", "issues": {"totalCount": "BIGINT"}, "forks": {"totalCount": "BIGINT"},
        "assignableUsers": {"totalCount": "BIGINT"}, "deployments": {"totalCount": "BIGINT"},
        "environments": {"totalCount": "BIGINT"}, "milestones": {"totalCount": "BIGINT"},
        "releases": {"totalCount": "BIGINT"}, "pullRequests": {"totalCount": "BIGINT"},
        "watchers": {"totalCount": "BIGINT"}}') AS node
    FROM edges
), marked AS (
    SELECT *, node.owner.login || '/' || node.name AS reponame,
           CAST(row_number() OVER w = 1 OR node IS DISTINCT FROM lag(node) OVER w AS INTEGER) AS starts
    FROM copies WHERE node.owner.login || '/' || node.name IS NOT NULL
    WINDOW w AS (PARTITION BY node.owner.login || '/' || node.name ORDER BY landed_id, edge_index)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY reponame ORDER BY landed_id, edge_index) AS version FROM marked
), versions AS (
    SELECT reponame, CAST(version AS INTEGER) AS version, arg_min(landed_at, (landed_id, edge_index)) AS valid_from,
           count(*) AS copies, arg_min(node, (landed_id, edge_index)) AS node
    FROM numbered GROUP BY ALL
)
SELECT reponame, version, valid_from, lead(valid_from) OVER (PARTITION BY reponame ORDER BY version) AS valid_to, copies,
       node.stargazerCount AS stargazerCount, node.issues.totalCount AS issues
FROM versions
