-- Extreme when any numeric column is strictly above its k = 3 upper fence of the whole table.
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
), f AS (
    SELECT variable, quantile_cont(x, 0.75) + 3 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS upper
    FROM u GROUP BY variable
)
SELECT u.repo_id, coalesce(bool_or(u.x > f.upper), false) AS extreme
FROM u JOIN f ON f.variable = u.variable
GROUP BY u.repo_id
