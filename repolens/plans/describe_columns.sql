-- Count, mean, sample deviation, min, interpolated quartiles and max of each numeric column.
SELECT variable, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       CAST(min(x) AS DOUBLE) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, CAST(max(x) AS DOUBLE) AS max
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
