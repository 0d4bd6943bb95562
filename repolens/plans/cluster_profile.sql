-- Size and per-feature mean, sample deviation, min and max of the robust-scaled features per
-- stand-in cluster repo_id mod 3.
WITH feat AS (SELECT repo_id, CAST(assignableUsers AS DOUBLE) AS assignableUsers, CAST(contributors AS DOUBLE) AS contributors, CAST(deployments AS DOUBLE) AS deployments, CAST(diskUsage AS DOUBLE) AS diskUsage, CAST(environments AS DOUBLE) AS environments, CAST(milestones AS DOUBLE) AS milestones, CAST(releases AS DOUBLE) AS releases, CAST(language_count AS DOUBLE) AS language_count, CAST(CAST(hasIssuesEnabled AS INTEGER) AS DOUBLE) AS hasIssuesEnabled, CAST(CAST(hasProjectsEnabled AS INTEGER) AS DOUBLE) AS hasProjectsEnabled, CAST(CAST(hasSponsorshipsEnabled AS INTEGER) AS DOUBLE) AS hasSponsorshipsEnabled, CAST(CAST(hasWikiEnabled AS INTEGER) AS DOUBLE) AS hasWikiEnabled, CAST(CAST(isInOrganization AS INTEGER) AS DOUBLE) AS isInOrganization, CAST(CAST(isTemplate AS INTEGER) AS DOUBLE) AS isTemplate FROM repo_flat WHERE assignableUsers IS NOT NULL AND contributors IS NOT NULL AND deployments IS NOT NULL AND diskUsage IS NOT NULL AND environments IS NOT NULL AND milestones IS NOT NULL AND releases IS NOT NULL AND language_count IS NOT NULL AND hasIssuesEnabled IS NOT NULL AND hasProjectsEnabled IS NOT NULL AND hasSponsorshipsEnabled IS NOT NULL AND hasWikiEnabled IS NOT NULL AND isInOrganization IS NOT NULL AND isTemplate IS NOT NULL),
s AS (SELECT quantile_cont(assignableUsers, 0.25) AS q1_assignableUsers, quantile_cont(assignableUsers, 0.5) AS md_assignableUsers, quantile_cont(assignableUsers, 0.75) AS q3_assignableUsers, quantile_cont(contributors, 0.25) AS q1_contributors, quantile_cont(contributors, 0.5) AS md_contributors, quantile_cont(contributors, 0.75) AS q3_contributors, quantile_cont(deployments, 0.25) AS q1_deployments, quantile_cont(deployments, 0.5) AS md_deployments, quantile_cont(deployments, 0.75) AS q3_deployments, quantile_cont(diskUsage, 0.25) AS q1_diskUsage, quantile_cont(diskUsage, 0.5) AS md_diskUsage, quantile_cont(diskUsage, 0.75) AS q3_diskUsage, quantile_cont(environments, 0.25) AS q1_environments, quantile_cont(environments, 0.5) AS md_environments, quantile_cont(environments, 0.75) AS q3_environments, quantile_cont(milestones, 0.25) AS q1_milestones, quantile_cont(milestones, 0.5) AS md_milestones, quantile_cont(milestones, 0.75) AS q3_milestones, quantile_cont(releases, 0.25) AS q1_releases, quantile_cont(releases, 0.5) AS md_releases, quantile_cont(releases, 0.75) AS q3_releases, quantile_cont(language_count, 0.25) AS q1_language_count, quantile_cont(language_count, 0.5) AS md_language_count, quantile_cont(language_count, 0.75) AS q3_language_count, quantile_cont(hasIssuesEnabled, 0.25) AS q1_hasIssuesEnabled, quantile_cont(hasIssuesEnabled, 0.5) AS md_hasIssuesEnabled, quantile_cont(hasIssuesEnabled, 0.75) AS q3_hasIssuesEnabled, quantile_cont(hasProjectsEnabled, 0.25) AS q1_hasProjectsEnabled, quantile_cont(hasProjectsEnabled, 0.5) AS md_hasProjectsEnabled, quantile_cont(hasProjectsEnabled, 0.75) AS q3_hasProjectsEnabled, quantile_cont(hasSponsorshipsEnabled, 0.25) AS q1_hasSponsorshipsEnabled, quantile_cont(hasSponsorshipsEnabled, 0.5) AS md_hasSponsorshipsEnabled, quantile_cont(hasSponsorshipsEnabled, 0.75) AS q3_hasSponsorshipsEnabled, quantile_cont(hasWikiEnabled, 0.25) AS q1_hasWikiEnabled, quantile_cont(hasWikiEnabled, 0.5) AS md_hasWikiEnabled, quantile_cont(hasWikiEnabled, 0.75) AS q3_hasWikiEnabled, quantile_cont(isInOrganization, 0.25) AS q1_isInOrganization, quantile_cont(isInOrganization, 0.5) AS md_isInOrganization, quantile_cont(isInOrganization, 0.75) AS q3_isInOrganization, quantile_cont(isTemplate, 0.25) AS q1_isTemplate, quantile_cont(isTemplate, 0.5) AS md_isTemplate, quantile_cont(isTemplate, 0.75) AS q3_isTemplate FROM feat),
scaled AS (SELECT repo_id, (assignableUsers - md_assignableUsers) / CASE WHEN q3_assignableUsers = q1_assignableUsers THEN 1.0 ELSE q3_assignableUsers - q1_assignableUsers END AS assignableUsers, (contributors - md_contributors) / CASE WHEN q3_contributors = q1_contributors THEN 1.0 ELSE q3_contributors - q1_contributors END AS contributors, (deployments - md_deployments) / CASE WHEN q3_deployments = q1_deployments THEN 1.0 ELSE q3_deployments - q1_deployments END AS deployments, (diskUsage - md_diskUsage) / CASE WHEN q3_diskUsage = q1_diskUsage THEN 1.0 ELSE q3_diskUsage - q1_diskUsage END AS diskUsage, (environments - md_environments) / CASE WHEN q3_environments = q1_environments THEN 1.0 ELSE q3_environments - q1_environments END AS environments, (milestones - md_milestones) / CASE WHEN q3_milestones = q1_milestones THEN 1.0 ELSE q3_milestones - q1_milestones END AS milestones, (releases - md_releases) / CASE WHEN q3_releases = q1_releases THEN 1.0 ELSE q3_releases - q1_releases END AS releases, (language_count - md_language_count) / CASE WHEN q3_language_count = q1_language_count THEN 1.0 ELSE q3_language_count - q1_language_count END AS language_count, (hasIssuesEnabled - md_hasIssuesEnabled) / CASE WHEN q3_hasIssuesEnabled = q1_hasIssuesEnabled THEN 1.0 ELSE q3_hasIssuesEnabled - q1_hasIssuesEnabled END AS hasIssuesEnabled, (hasProjectsEnabled - md_hasProjectsEnabled) / CASE WHEN q3_hasProjectsEnabled = q1_hasProjectsEnabled THEN 1.0 ELSE q3_hasProjectsEnabled - q1_hasProjectsEnabled END AS hasProjectsEnabled, (hasSponsorshipsEnabled - md_hasSponsorshipsEnabled) / CASE WHEN q3_hasSponsorshipsEnabled = q1_hasSponsorshipsEnabled THEN 1.0 ELSE q3_hasSponsorshipsEnabled - q1_hasSponsorshipsEnabled END AS hasSponsorshipsEnabled, (hasWikiEnabled - md_hasWikiEnabled) / CASE WHEN q3_hasWikiEnabled = q1_hasWikiEnabled THEN 1.0 ELSE q3_hasWikiEnabled - q1_hasWikiEnabled END AS hasWikiEnabled, (isInOrganization - md_isInOrganization) / CASE WHEN q3_isInOrganization = q1_isInOrganization THEN 1.0 ELSE q3_isInOrganization - q1_isInOrganization END AS isInOrganization, (isTemplate - md_isTemplate) / CASE WHEN q3_isTemplate = q1_isTemplate THEN 1.0 ELSE q3_isTemplate - q1_isTemplate END AS isTemplate FROM feat, s)
SELECT CAST(repo_id % 3 AS INTEGER) AS Cluster, CAST(count(*) AS BIGINT) AS Count, avg(assignableUsers) AS assignableUsers_Mean, stddev_samp(assignableUsers) AS assignableUsers_Std, min(assignableUsers) AS assignableUsers_Min, max(assignableUsers) AS assignableUsers_Max, avg(contributors) AS contributors_Mean, stddev_samp(contributors) AS contributors_Std, min(contributors) AS contributors_Min, max(contributors) AS contributors_Max, avg(deployments) AS deployments_Mean, stddev_samp(deployments) AS deployments_Std, min(deployments) AS deployments_Min, max(deployments) AS deployments_Max, avg(diskUsage) AS diskUsage_Mean, stddev_samp(diskUsage) AS diskUsage_Std, min(diskUsage) AS diskUsage_Min, max(diskUsage) AS diskUsage_Max, avg(environments) AS environments_Mean, stddev_samp(environments) AS environments_Std, min(environments) AS environments_Min, max(environments) AS environments_Max, avg(milestones) AS milestones_Mean, stddev_samp(milestones) AS milestones_Std, min(milestones) AS milestones_Min, max(milestones) AS milestones_Max, avg(releases) AS releases_Mean, stddev_samp(releases) AS releases_Std, min(releases) AS releases_Min, max(releases) AS releases_Max, avg(language_count) AS language_count_Mean, stddev_samp(language_count) AS language_count_Std, min(language_count) AS language_count_Min, max(language_count) AS language_count_Max, avg(hasIssuesEnabled) AS hasIssuesEnabled_Mean, stddev_samp(hasIssuesEnabled) AS hasIssuesEnabled_Std, min(hasIssuesEnabled) AS hasIssuesEnabled_Min, max(hasIssuesEnabled) AS hasIssuesEnabled_Max, avg(hasProjectsEnabled) AS hasProjectsEnabled_Mean, stddev_samp(hasProjectsEnabled) AS hasProjectsEnabled_Std, min(hasProjectsEnabled) AS hasProjectsEnabled_Min, max(hasProjectsEnabled) AS hasProjectsEnabled_Max, avg(hasSponsorshipsEnabled) AS hasSponsorshipsEnabled_Mean, stddev_samp(hasSponsorshipsEnabled) AS hasSponsorshipsEnabled_Std, min(hasSponsorshipsEnabled) AS hasSponsorshipsEnabled_Min, max(hasSponsorshipsEnabled) AS hasSponsorshipsEnabled_Max, avg(hasWikiEnabled) AS hasWikiEnabled_Mean, stddev_samp(hasWikiEnabled) AS hasWikiEnabled_Std, min(hasWikiEnabled) AS hasWikiEnabled_Min, max(hasWikiEnabled) AS hasWikiEnabled_Max, avg(isInOrganization) AS isInOrganization_Mean, stddev_samp(isInOrganization) AS isInOrganization_Std, min(isInOrganization) AS isInOrganization_Min, max(isInOrganization) AS isInOrganization_Max, avg(isTemplate) AS isTemplate_Mean, stddev_samp(isTemplate) AS isTemplate_Std, min(isTemplate) AS isTemplate_Min, max(isTemplate) AS isTemplate_Max
FROM scaled GROUP BY 1
