-- Equal-width codes 0..4: the number of inner edges min + i (max - min) / 5 at or below x.
WITH u AS (
    SELECT repo_id, v.variable, CAST(v.x AS DOUBLE) AS x FROM repo_flat, LATERAL (VALUES
        ('stargazerCount', stargazerCount),
        ('forkCount', forkCount),
        ('diskUsage', diskUsage),
        ('contributors', contributors),
        ('issues', issues),
        ('forks', forks),
        ('assignableUsers', assignableUsers),
        ('deployments', deployments),
        ('environments', environments),
        ('milestones', milestones),
        ('releases', releases),
        ('pullRequests', pullRequests),
        ('watchers', watchers)) AS v(variable, x)
), r AS (SELECT variable, min(x) AS lo, max(x) AS hi FROM u GROUP BY variable)
SELECT u.repo_id, u.variable,
       CAST(CASE WHEN u.x IS NULL THEN NULL WHEN r.hi = r.lo THEN 0 ELSE
            (u.x >= r.lo + 1 * (r.hi - r.lo) / 5)::INT + (u.x >= r.lo + 2 * (r.hi - r.lo) / 5)::INT
          + (u.x >= r.lo + 3 * (r.hi - r.lo) / 5)::INT + (u.x >= r.lo + 4 * (r.hi - r.lo) / 5)::INT END AS INTEGER) AS code
FROM u JOIN r ON r.variable = u.variable
