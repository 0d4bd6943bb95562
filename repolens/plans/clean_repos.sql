-- Nested records flattened: counts unwrapped, struct fields joined by '_', key and language
-- count added, times parsed as UTC.
SELECT databaseId, owner.login || '/' || name AS reponame, owner.login AS owner_login, owner.url AS owner_url,
       name, description, stargazerCount, forkCount, diskUsage,
       try_strptime(createdAt, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) AS createdAt,
       try_strptime(updatedAt, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) AS updatedAt,
       try_strptime(pushedAt, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) AS pushedAt,
       licenseInfo.name AS licenseInfo_name, primaryLanguage.name AS primaryLanguage_name,
       array_to_string(list_transform(languages.nodes, lambda x: x.name), ', ') AS languages_nodes,
       CAST(coalesce(len(languages.nodes), 0) AS INTEGER) AS language_count,
       isArchived, isEmpty, isFork, isInOrganization, isPrivate, isTemplate, hasIssuesEnabled, hasWikiEnabled, hasProjectsEnabled, hasSponsorshipsEnabled, mergeCommitAllowed, viewerCanSubscribe,
       issues.totalCount AS issues, forks.totalCount AS forks, assignableUsers.totalCount AS assignableUsers, deployments.totalCount AS deployments, environments.totalCount AS environments, milestones.totalCount AS milestones, releases.totalCount AS releases, pullRequests.totalCount AS pullRequests, watchers.totalCount AS watchers
FROM repositories
