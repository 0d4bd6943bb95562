-- Quartiles, IQR and fences Q1 - k IQR, Q3 + k IQR for k = 1.5 and 3.
WITH q AS (
    SELECT variable, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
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
), ks AS (SELECT unnest([1.5, 3.0]) AS k)
SELECT variable, CAST(k AS DOUBLE) AS k, q1, q3, q3 - q1 AS iqr, q1 - k * (q3 - q1) AS lower, q3 + k * (q3 - q1) AS upper
FROM q, ks
