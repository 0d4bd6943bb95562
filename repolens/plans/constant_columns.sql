-- Distinct non-null values per column (compared as exact text) and whether there is at most one.
WITH d AS (
    SELECT variable AS "column", CAST(count(DISTINCT x) AS BIGINT) AS distinct_values
    FROM repo_flat, LATERAL (VALUES
        ('repo_id', CAST(repo_id AS VARCHAR)),
        ('createdAt', CAST(createdAt AS VARCHAR)),
        ('pushedAt', CAST(pushedAt AS VARCHAR)),
        ('updatedAt', CAST(updatedAt AS VARCHAR)),
        ('stargazerCount', CAST(stargazerCount AS VARCHAR)),
        ('forkCount', CAST(forkCount AS VARCHAR)),
        ('diskUsage', CAST(diskUsage AS VARCHAR)),
        ('contributors', CAST(contributors AS VARCHAR)),
        ('issues', CAST(issues AS VARCHAR)),
        ('forks', CAST(forks AS VARCHAR)),
        ('assignableUsers', CAST(assignableUsers AS VARCHAR)),
        ('deployments', CAST(deployments AS VARCHAR)),
        ('environments', CAST(environments AS VARCHAR)),
        ('milestones', CAST(milestones AS VARCHAR)),
        ('releases', CAST(releases AS VARCHAR)),
        ('pullRequests', CAST(pullRequests AS VARCHAR)),
        ('watchers', CAST(watchers AS VARCHAR)),
        ('name', CAST(name AS VARCHAR)),
        ('description', CAST(description AS VARCHAR)),
        ('isArchived', CAST(isArchived AS VARCHAR)),
        ('isEmpty', CAST(isEmpty AS VARCHAR)),
        ('isFork', CAST(isFork AS VARCHAR)),
        ('isInOrganization', CAST(isInOrganization AS VARCHAR)),
        ('isPrivate', CAST(isPrivate AS VARCHAR)),
        ('isTemplate', CAST(isTemplate AS VARCHAR)),
        ('hasIssuesEnabled', CAST(hasIssuesEnabled AS VARCHAR)),
        ('hasWikiEnabled', CAST(hasWikiEnabled AS VARCHAR)),
        ('hasProjectsEnabled', CAST(hasProjectsEnabled AS VARCHAR)),
        ('hasSponsorshipsEnabled', CAST(hasSponsorshipsEnabled AS VARCHAR)),
        ('mergeCommitAllowed', CAST(mergeCommitAllowed AS VARCHAR)),
        ('viewerCanSubscribe', CAST(viewerCanSubscribe AS VARCHAR)),
        ('owner_login', CAST(owner_login AS VARCHAR)),
        ('owner_url', CAST(owner_url AS VARCHAR)),
        ('licenseInfo_name', CAST(licenseInfo_name AS VARCHAR)),
        ('primaryLanguage_name', CAST(primaryLanguage_name AS VARCHAR)),
        ('languages_nodes', CAST(languages_nodes AS VARCHAR)),
        ('reponame', CAST(reponame AS VARCHAR)),
        ('language_count', CAST(language_count AS VARCHAR))) AS v(variable, x)
    GROUP BY variable
)
SELECT "column", distinct_values, distinct_values <= 1 AS is_constant FROM d
