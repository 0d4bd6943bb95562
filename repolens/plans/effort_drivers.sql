-- Spearman's correlation of each numeric attribute with developer-months.
WITH effort AS (
    SELECT repo.id AS repo_id, count(DISTINCT (actor.id, date_trunc('month', created_at))) AS developer_months
    FROM archive_events WHERE type = 'PushEvent' AND public AND repo.id IS NOT NULL AND actor.id IS NOT NULL GROUP BY 1
), long AS (
    UNPIVOT (SELECT stargazerCount, forkCount, diskUsage, contributors, issues, forks, assignableUsers, deployments, environments,
                    milestones, releases, pullRequests, watchers, language_count, developer_months
             FROM repo_flat JOIN effort USING (repo_id))
    ON COLUMNS(* EXCLUDE developer_months) INTO NAME variable VALUE x
), ranked AS (
    SELECT variable,
           rank() OVER (PARTITION BY variable ORDER BY x) + (count(*) OVER (PARTITION BY variable, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY variable ORDER BY developer_months)
               + (count(*) OVER (PARTITION BY variable, developer_months) - 1) / 2.0 AS ry
    FROM long
)
SELECT variable, count(*) AS n, CASE WHEN count(DISTINCT rx) > 1 AND count(DISTINCT ry) > 1 THEN corr(rx, ry) END AS rho
FROM ranked GROUP BY variable
