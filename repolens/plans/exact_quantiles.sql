-- Quartiles interpolated at position (n - 1) p of the sorted non-null values.
WITH q AS (
    SELECT variable, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM repo_flat, LATERAL (VALUES
        ('stargazerCount', CAST(stargazerCount AS DOUBLE)),
        ('forkCount', CAST(forkCount AS DOUBLE)),
        ('diskUsage', CAST(diskUsage AS DOUBLE)),
        ('contributors', CAST(contributors AS DOUBLE)),
        ('issues', CAST(issues AS DOUBLE)),
        ('forks', CAST(forks AS DOUBLE)),
        ('assignableUsers', CAST(assignableUsers AS DOUBLE)),
        ('deployments', CAST(deployments AS DOUBLE)),
        ('environments', CAST(environments AS DOUBLE)),
        ('milestones', CAST(milestones AS DOUBLE)),
        ('releases', CAST(releases AS DOUBLE)),
        ('pullRequests', CAST(pullRequests AS DOUBLE)),
        ('watchers', CAST(watchers AS DOUBLE))) AS v(variable, x)
    GROUP BY variable
)
SELECT variable, 0.25 AS p, q1 AS value FROM q
UNION ALL SELECT variable, 0.5, q2 FROM q
UNION ALL SELECT variable, 0.75, q3 FROM q
