-- Id plus eight numbers and six flags (1/0) as DOUBLE; nulls stay null.
SELECT repo_id, CAST(assignableUsers AS DOUBLE) AS assignableUsers, CAST(contributors AS DOUBLE) AS contributors, CAST(deployments AS DOUBLE) AS deployments, CAST(diskUsage AS DOUBLE) AS diskUsage, CAST(environments AS DOUBLE) AS environments, CAST(milestones AS DOUBLE) AS milestones, CAST(releases AS DOUBLE) AS releases, CAST(language_count AS DOUBLE) AS language_count, CAST(CAST(hasIssuesEnabled AS INTEGER) AS DOUBLE) AS hasIssuesEnabled, CAST(CAST(hasProjectsEnabled AS INTEGER) AS DOUBLE) AS hasProjectsEnabled, CAST(CAST(hasSponsorshipsEnabled AS INTEGER) AS DOUBLE) AS hasSponsorshipsEnabled, CAST(CAST(hasWikiEnabled AS INTEGER) AS DOUBLE) AS hasWikiEnabled, CAST(CAST(isInOrganization AS INTEGER) AS DOUBLE) AS isInOrganization, CAST(CAST(isTemplate AS INTEGER) AS DOUBLE) AS isTemplate
FROM repo_flat
