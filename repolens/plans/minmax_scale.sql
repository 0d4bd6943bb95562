-- Rows with all fourteen features, each scaled (x - min) / (max - min), 0 for a constant.
WITH feat AS (SELECT repo_id, CAST(assignableUsers AS DOUBLE) AS assignableUsers, CAST(contributors AS DOUBLE) AS contributors, CAST(deployments AS DOUBLE) AS deployments, CAST(diskUsage AS DOUBLE) AS diskUsage, CAST(environments AS DOUBLE) AS environments, CAST(milestones AS DOUBLE) AS milestones, CAST(releases AS DOUBLE) AS releases, CAST(language_count AS DOUBLE) AS language_count, CAST(CAST(hasIssuesEnabled AS INTEGER) AS DOUBLE) AS hasIssuesEnabled, CAST(CAST(hasProjectsEnabled AS INTEGER) AS DOUBLE) AS hasProjectsEnabled, CAST(CAST(hasSponsorshipsEnabled AS INTEGER) AS DOUBLE) AS hasSponsorshipsEnabled, CAST(CAST(hasWikiEnabled AS INTEGER) AS DOUBLE) AS hasWikiEnabled, CAST(CAST(isInOrganization AS INTEGER) AS DOUBLE) AS isInOrganization, CAST(CAST(isTemplate AS INTEGER) AS DOUBLE) AS isTemplate FROM repo_flat WHERE assignableUsers IS NOT NULL AND contributors IS NOT NULL AND deployments IS NOT NULL AND diskUsage IS NOT NULL AND environments IS NOT NULL AND milestones IS NOT NULL AND releases IS NOT NULL AND language_count IS NOT NULL AND hasIssuesEnabled IS NOT NULL AND hasProjectsEnabled IS NOT NULL AND hasSponsorshipsEnabled IS NOT NULL AND hasWikiEnabled IS NOT NULL AND isInOrganization IS NOT NULL AND isTemplate IS NOT NULL),
s AS (SELECT min(assignableUsers) AS lo_assignableUsers, max(assignableUsers) AS hi_assignableUsers, min(contributors) AS lo_contributors, max(contributors) AS hi_contributors, min(deployments) AS lo_deployments, max(deployments) AS hi_deployments, min(diskUsage) AS lo_diskUsage, max(diskUsage) AS hi_diskUsage, min(environments) AS lo_environments, max(environments) AS hi_environments, min(milestones) AS lo_milestones, max(milestones) AS hi_milestones, min(releases) AS lo_releases, max(releases) AS hi_releases, min(language_count) AS lo_language_count, max(language_count) AS hi_language_count, min(hasIssuesEnabled) AS lo_hasIssuesEnabled, max(hasIssuesEnabled) AS hi_hasIssuesEnabled, min(hasProjectsEnabled) AS lo_hasProjectsEnabled, max(hasProjectsEnabled) AS hi_hasProjectsEnabled, min(hasSponsorshipsEnabled) AS lo_hasSponsorshipsEnabled, max(hasSponsorshipsEnabled) AS hi_hasSponsorshipsEnabled, min(hasWikiEnabled) AS lo_hasWikiEnabled, max(hasWikiEnabled) AS hi_hasWikiEnabled, min(isInOrganization) AS lo_isInOrganization, max(isInOrganization) AS hi_isInOrganization, min(isTemplate) AS lo_isTemplate, max(isTemplate) AS hi_isTemplate FROM feat)
SELECT repo_id, CASE WHEN hi_assignableUsers = lo_assignableUsers THEN 0.0 ELSE (assignableUsers - lo_assignableUsers) / (hi_assignableUsers - lo_assignableUsers) END AS assignableUsers, CASE WHEN hi_contributors = lo_contributors THEN 0.0 ELSE (contributors - lo_contributors) / (hi_contributors - lo_contributors) END AS contributors, CASE WHEN hi_deployments = lo_deployments THEN 0.0 ELSE (deployments - lo_deployments) / (hi_deployments - lo_deployments) END AS deployments, CASE WHEN hi_diskUsage = lo_diskUsage THEN 0.0 ELSE (diskUsage - lo_diskUsage) / (hi_diskUsage - lo_diskUsage) END AS diskUsage, CASE WHEN hi_environments = lo_environments THEN 0.0 ELSE (environments - lo_environments) / (hi_environments - lo_environments) END AS environments, CASE WHEN hi_milestones = lo_milestones THEN 0.0 ELSE (milestones - lo_milestones) / (hi_milestones - lo_milestones) END AS milestones, CASE WHEN hi_releases = lo_releases THEN 0.0 ELSE (releases - lo_releases) / (hi_releases - lo_releases) END AS releases, CASE WHEN hi_language_count = lo_language_count THEN 0.0 ELSE (language_count - lo_language_count) / (hi_language_count - lo_language_count) END AS language_count, CASE WHEN hi_hasIssuesEnabled = lo_hasIssuesEnabled THEN 0.0 ELSE (hasIssuesEnabled - lo_hasIssuesEnabled) / (hi_hasIssuesEnabled - lo_hasIssuesEnabled) END AS hasIssuesEnabled, CASE WHEN hi_hasProjectsEnabled = lo_hasProjectsEnabled THEN 0.0 ELSE (hasProjectsEnabled - lo_hasProjectsEnabled) / (hi_hasProjectsEnabled - lo_hasProjectsEnabled) END AS hasProjectsEnabled, CASE WHEN hi_hasSponsorshipsEnabled = lo_hasSponsorshipsEnabled THEN 0.0 ELSE (hasSponsorshipsEnabled - lo_hasSponsorshipsEnabled) / (hi_hasSponsorshipsEnabled - lo_hasSponsorshipsEnabled) END AS hasSponsorshipsEnabled, CASE WHEN hi_hasWikiEnabled = lo_hasWikiEnabled THEN 0.0 ELSE (hasWikiEnabled - lo_hasWikiEnabled) / (hi_hasWikiEnabled - lo_hasWikiEnabled) END AS hasWikiEnabled, CASE WHEN hi_isInOrganization = lo_isInOrganization THEN 0.0 ELSE (isInOrganization - lo_isInOrganization) / (hi_isInOrganization - lo_isInOrganization) END AS isInOrganization, CASE WHEN hi_isTemplate = lo_isTemplate THEN 0.0 ELSE (isTemplate - lo_isTemplate) / (hi_isTemplate - lo_isTemplate) END AS isTemplate
FROM feat, s
