-- Repository keys found in neither contributor lookup, with their row counts.
SELECT owner.login || '/' || name AS reponame, CAST(count(*) AS BIGINT) AS rows
FROM repositories r
WHERE NOT EXISTS (SELECT 1 FROM contributor_counts c WHERE c.Repository = r.owner.login || '/' || r.name)
  AND NOT EXISTS (SELECT 1 FROM contributor_fallback f
                  WHERE f.owner.login || '/' || f.name = r.owner.login || '/' || r.name)
GROUP BY 1
