-- Davies-Bouldin index of the stand-in labels (repo_id mod 4) - 1 over robust-scaled features.
WITH feat AS (SELECT repo_id, CAST(assignableUsers AS DOUBLE) AS assignableUsers, CAST(contributors AS DOUBLE) AS contributors, CAST(deployments AS DOUBLE) AS deployments, CAST(diskUsage AS DOUBLE) AS diskUsage, CAST(environments AS DOUBLE) AS environments, CAST(milestones AS DOUBLE) AS milestones, CAST(releases AS DOUBLE) AS releases, CAST(language_count AS DOUBLE) AS language_count, CAST(CAST(hasIssuesEnabled AS INTEGER) AS DOUBLE) AS hasIssuesEnabled, CAST(CAST(hasProjectsEnabled AS INTEGER) AS DOUBLE) AS hasProjectsEnabled, CAST(CAST(hasSponsorshipsEnabled AS INTEGER) AS DOUBLE) AS hasSponsorshipsEnabled, CAST(CAST(hasWikiEnabled AS INTEGER) AS DOUBLE) AS hasWikiEnabled, CAST(CAST(isInOrganization AS INTEGER) AS DOUBLE) AS isInOrganization, CAST(CAST(isTemplate AS INTEGER) AS DOUBLE) AS isTemplate FROM repo_flat WHERE assignableUsers IS NOT NULL AND contributors IS NOT NULL AND deployments IS NOT NULL AND diskUsage IS NOT NULL AND environments IS NOT NULL AND milestones IS NOT NULL AND releases IS NOT NULL AND language_count IS NOT NULL AND hasIssuesEnabled IS NOT NULL AND hasProjectsEnabled IS NOT NULL AND hasSponsorshipsEnabled IS NOT NULL AND hasWikiEnabled IS NOT NULL AND isInOrganization IS NOT NULL AND isTemplate IS NOT NULL),
st AS (SELECT quantile_cont(assignableUsers, 0.25) AS q1_assignableUsers, quantile_cont(assignableUsers, 0.5) AS md_assignableUsers, quantile_cont(assignableUsers, 0.75) AS q3_assignableUsers, quantile_cont(contributors, 0.25) AS q1_contributors, quantile_cont(contributors, 0.5) AS md_contributors, quantile_cont(contributors, 0.75) AS q3_contributors, quantile_cont(deployments, 0.25) AS q1_deployments, quantile_cont(deployments, 0.5) AS md_deployments, quantile_cont(deployments, 0.75) AS q3_deployments, quantile_cont(diskUsage, 0.25) AS q1_diskUsage, quantile_cont(diskUsage, 0.5) AS md_diskUsage, quantile_cont(diskUsage, 0.75) AS q3_diskUsage, quantile_cont(environments, 0.25) AS q1_environments, quantile_cont(environments, 0.5) AS md_environments, quantile_cont(environments, 0.75) AS q3_environments, quantile_cont(milestones, 0.25) AS q1_milestones, quantile_cont(milestones, 0.5) AS md_milestones, quantile_cont(milestones, 0.75) AS q3_milestones, quantile_cont(releases, 0.25) AS q1_releases, quantile_cont(releases, 0.5) AS md_releases, quantile_cont(releases, 0.75) AS q3_releases, quantile_cont(language_count, 0.25) AS q1_language_count, quantile_cont(language_count, 0.5) AS md_language_count, quantile_cont(language_count, 0.75) AS q3_language_count, quantile_cont(hasIssuesEnabled, 0.25) AS q1_hasIssuesEnabled, quantile_cont(hasIssuesEnabled, 0.5) AS md_hasIssuesEnabled, quantile_cont(hasIssuesEnabled, 0.75) AS q3_hasIssuesEnabled, quantile_cont(hasProjectsEnabled, 0.25) AS q1_hasProjectsEnabled, quantile_cont(hasProjectsEnabled, 0.5) AS md_hasProjectsEnabled, quantile_cont(hasProjectsEnabled, 0.75) AS q3_hasProjectsEnabled, quantile_cont(hasSponsorshipsEnabled, 0.25) AS q1_hasSponsorshipsEnabled, quantile_cont(hasSponsorshipsEnabled, 0.5) AS md_hasSponsorshipsEnabled, quantile_cont(hasSponsorshipsEnabled, 0.75) AS q3_hasSponsorshipsEnabled, quantile_cont(hasWikiEnabled, 0.25) AS q1_hasWikiEnabled, quantile_cont(hasWikiEnabled, 0.5) AS md_hasWikiEnabled, quantile_cont(hasWikiEnabled, 0.75) AS q3_hasWikiEnabled, quantile_cont(isInOrganization, 0.25) AS q1_isInOrganization, quantile_cont(isInOrganization, 0.5) AS md_isInOrganization, quantile_cont(isInOrganization, 0.75) AS q3_isInOrganization, quantile_cont(isTemplate, 0.25) AS q1_isTemplate, quantile_cont(isTemplate, 0.5) AS md_isTemplate, quantile_cont(isTemplate, 0.75) AS q3_isTemplate FROM feat),
scaled AS (SELECT repo_id, (repo_id % 4) - 1 AS cluster, (assignableUsers - md_assignableUsers) / CASE WHEN q3_assignableUsers = q1_assignableUsers THEN 1.0 ELSE q3_assignableUsers - q1_assignableUsers END AS assignableUsers, (contributors - md_contributors) / CASE WHEN q3_contributors = q1_contributors THEN 1.0 ELSE q3_contributors - q1_contributors END AS contributors, (deployments - md_deployments) / CASE WHEN q3_deployments = q1_deployments THEN 1.0 ELSE q3_deployments - q1_deployments END AS deployments, (diskUsage - md_diskUsage) / CASE WHEN q3_diskUsage = q1_diskUsage THEN 1.0 ELSE q3_diskUsage - q1_diskUsage END AS diskUsage, (environments - md_environments) / CASE WHEN q3_environments = q1_environments THEN 1.0 ELSE q3_environments - q1_environments END AS environments, (milestones - md_milestones) / CASE WHEN q3_milestones = q1_milestones THEN 1.0 ELSE q3_milestones - q1_milestones END AS milestones, (releases - md_releases) / CASE WHEN q3_releases = q1_releases THEN 1.0 ELSE q3_releases - q1_releases END AS releases, (language_count - md_language_count) / CASE WHEN q3_language_count = q1_language_count THEN 1.0 ELSE q3_language_count - q1_language_count END AS language_count, (hasIssuesEnabled - md_hasIssuesEnabled) / CASE WHEN q3_hasIssuesEnabled = q1_hasIssuesEnabled THEN 1.0 ELSE q3_hasIssuesEnabled - q1_hasIssuesEnabled END AS hasIssuesEnabled, (hasProjectsEnabled - md_hasProjectsEnabled) / CASE WHEN q3_hasProjectsEnabled = q1_hasProjectsEnabled THEN 1.0 ELSE q3_hasProjectsEnabled - q1_hasProjectsEnabled END AS hasProjectsEnabled, (hasSponsorshipsEnabled - md_hasSponsorshipsEnabled) / CASE WHEN q3_hasSponsorshipsEnabled = q1_hasSponsorshipsEnabled THEN 1.0 ELSE q3_hasSponsorshipsEnabled - q1_hasSponsorshipsEnabled END AS hasSponsorshipsEnabled, (hasWikiEnabled - md_hasWikiEnabled) / CASE WHEN q3_hasWikiEnabled = q1_hasWikiEnabled THEN 1.0 ELSE q3_hasWikiEnabled - q1_hasWikiEnabled END AS hasWikiEnabled, (isInOrganization - md_isInOrganization) / CASE WHEN q3_isInOrganization = q1_isInOrganization THEN 1.0 ELSE q3_isInOrganization - q1_isInOrganization END AS isInOrganization, (isTemplate - md_isTemplate) / CASE WHEN q3_isTemplate = q1_isTemplate THEN 1.0 ELSE q3_isTemplate - q1_isTemplate END AS isTemplate FROM feat, st),
k AS (SELECT cluster, avg(assignableUsers) AS c_assignableUsers, avg(contributors) AS c_contributors, avg(deployments) AS c_deployments, avg(diskUsage) AS c_diskUsage, avg(environments) AS c_environments, avg(milestones) AS c_milestones, avg(releases) AS c_releases, avg(language_count) AS c_language_count, avg(hasIssuesEnabled) AS c_hasIssuesEnabled, avg(hasProjectsEnabled) AS c_hasProjectsEnabled, avg(hasSponsorshipsEnabled) AS c_hasSponsorshipsEnabled, avg(hasWikiEnabled) AS c_hasWikiEnabled, avg(isInOrganization) AS c_isInOrganization, avg(isTemplate) AS c_isTemplate FROM scaled GROUP BY cluster),
spread AS (SELECT s.cluster, avg(sqrt(pow(s.assignableUsers - k.c_assignableUsers, 2) + pow(s.contributors - k.c_contributors, 2) + pow(s.deployments - k.c_deployments, 2) + pow(s.diskUsage - k.c_diskUsage, 2) + pow(s.environments - k.c_environments, 2) + pow(s.milestones - k.c_milestones, 2) + pow(s.releases - k.c_releases, 2) + pow(s.language_count - k.c_language_count, 2) + pow(s.hasIssuesEnabled - k.c_hasIssuesEnabled, 2) + pow(s.hasProjectsEnabled - k.c_hasProjectsEnabled, 2) + pow(s.hasSponsorshipsEnabled - k.c_hasSponsorshipsEnabled, 2) + pow(s.hasWikiEnabled - k.c_hasWikiEnabled, 2) + pow(s.isInOrganization - k.c_isInOrganization, 2) + pow(s.isTemplate - k.c_isTemplate, 2))) AS sp FROM scaled s JOIN k ON k.cluster = s.cluster GROUP BY s.cluster),
pairs AS (
    SELECT a.cluster AS i, max(CASE WHEN sqrt(pow(a.c_assignableUsers - b.c_assignableUsers, 2) + pow(a.c_contributors - b.c_contributors, 2) + pow(a.c_deployments - b.c_deployments, 2) + pow(a.c_diskUsage - b.c_diskUsage, 2) + pow(a.c_environments - b.c_environments, 2) + pow(a.c_milestones - b.c_milestones, 2) + pow(a.c_releases - b.c_releases, 2) + pow(a.c_language_count - b.c_language_count, 2) + pow(a.c_hasIssuesEnabled - b.c_hasIssuesEnabled, 2) + pow(a.c_hasProjectsEnabled - b.c_hasProjectsEnabled, 2) + pow(a.c_hasSponsorshipsEnabled - b.c_hasSponsorshipsEnabled, 2) + pow(a.c_hasWikiEnabled - b.c_hasWikiEnabled, 2) + pow(a.c_isInOrganization - b.c_isInOrganization, 2) + pow(a.c_isTemplate - b.c_isTemplate, 2)) = 0 THEN 0.0
                                    ELSE (sa.sp + sb.sp) / sqrt(pow(a.c_assignableUsers - b.c_assignableUsers, 2) + pow(a.c_contributors - b.c_contributors, 2) + pow(a.c_deployments - b.c_deployments, 2) + pow(a.c_diskUsage - b.c_diskUsage, 2) + pow(a.c_environments - b.c_environments, 2) + pow(a.c_milestones - b.c_milestones, 2) + pow(a.c_releases - b.c_releases, 2) + pow(a.c_language_count - b.c_language_count, 2) + pow(a.c_hasIssuesEnabled - b.c_hasIssuesEnabled, 2) + pow(a.c_hasProjectsEnabled - b.c_hasProjectsEnabled, 2) + pow(a.c_hasSponsorshipsEnabled - b.c_hasSponsorshipsEnabled, 2) + pow(a.c_hasWikiEnabled - b.c_hasWikiEnabled, 2) + pow(a.c_isInOrganization - b.c_isInOrganization, 2) + pow(a.c_isTemplate - b.c_isTemplate, 2)) END) AS r
    FROM k a JOIN k b ON a.cluster <> b.cluster
    JOIN spread sa ON sa.cluster = a.cluster JOIN spread sb ON sb.cluster = b.cluster
    GROUP BY a.cluster
)
SELECT CAST((SELECT count(*) FROM k) AS BIGINT) AS n_clusters,
       CASE WHEN (SELECT count(*) FROM k) < 2 THEN NULL ELSE (SELECT avg(r) FROM pairs) END AS davies_bouldin
