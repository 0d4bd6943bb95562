-- True and false shares of ten flags among non-null values, per contributor cohort.
WITH c AS (
    SELECT CASE WHEN contributors = 100 THEN 'eq_100' WHEN contributors < 100 THEN 'lt_100' END AS cohort, v.variable, v.x
    FROM repo_flat, LATERAL (VALUES
        ('isArchived', isArchived),
        ('isFork', isFork),
        ('isInOrganization', isInOrganization),
        ('isTemplate', isTemplate),
        ('hasIssuesEnabled', hasIssuesEnabled),
        ('hasWikiEnabled', hasWikiEnabled),
        ('hasProjectsEnabled', hasProjectsEnabled),
        ('hasSponsorshipsEnabled', hasSponsorshipsEnabled),
        ('mergeCommitAllowed', mergeCommitAllowed),
        ('viewerCanSubscribe', viewerCanSubscribe)) AS v(variable, x)
), grid AS (
    SELECT cohort, variable FROM (VALUES ('eq_100'), ('lt_100')) AS a(cohort),
        (VALUES ('isArchived'), ('isFork'), ('isInOrganization'), ('isTemplate'), ('hasIssuesEnabled'), ('hasWikiEnabled'), ('hasProjectsEnabled'), ('hasSponsorshipsEnabled'), ('mergeCommitAllowed'), ('viewerCanSubscribe')) AS b(variable)
), agg AS (
    SELECT cohort, variable, count_if(x) AS t, count_if(NOT x) AS f FROM c WHERE cohort IS NOT NULL GROUP BY 1, 2
)
SELECT g.cohort, g.variable,
       coalesce(CAST(a.t AS DOUBLE) / nullif(a.t + a.f, 0), 0.0) AS true_share,
       coalesce(CAST(a.f AS DOUBLE) / nullif(a.t + a.f, 0), 0.0) AS false_share
FROM grid g LEFT JOIN agg a ON a.cohort = g.cohort AND a.variable = g.variable
