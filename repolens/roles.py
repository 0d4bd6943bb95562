"""Column roles of the clean repository table.

The analyses read the flat table by these lists; the order of NUMERIC
matters for sequential trimming.
"""

# The 13 numeric columns, in the order the analyses process them.
NUMERIC = [
    "stargazerCount", "forkCount", "diskUsage", "contributors", "issues", "forks",
    "assignableUsers", "deployments", "environments", "milestones", "releases",
    "pullRequests", "watchers",
]

# The 20 categorical columns used for dependence scores.
CATEGORICAL = [
    "name", "description", "isArchived", "isEmpty", "isFork", "isInOrganization", "isPrivate",
    "isTemplate", "hasIssuesEnabled", "hasWikiEnabled", "hasProjectsEnabled",
    "hasSponsorshipsEnabled", "mergeCommitAllowed", "viewerCanSubscribe", "owner_login",
    "owner_url", "licenseInfo_name", "primaryLanguage_name", "languages_nodes", "reponame",
]

# The ten flags compared between contributor cohorts (all but isEmpty and isPrivate).
COHORT_FLAGS = [
    "isArchived", "isFork", "isInOrganization", "isTemplate", "hasIssuesEnabled",
    "hasWikiEnabled", "hasProjectsEnabled", "hasSponsorshipsEnabled", "mergeCommitAllowed",
    "viewerCanSubscribe",
]

# The eight flags of the rank and sampled tests (the ten without isFork and viewerCanSubscribe).
TEST_FLAGS = [
    "isArchived", "isInOrganization", "isTemplate", "hasIssuesEnabled", "hasWikiEnabled",
    "hasProjectsEnabled", "hasSponsorshipsEnabled", "mergeCommitAllowed",
]

# Clustering features: eight numbers, then six flags as 0/1.
CLUSTER_NUMERIC = [
    "assignableUsers", "contributors", "deployments", "diskUsage", "environments",
    "milestones", "releases", "language_count",
]
CLUSTER_FLAGS = [
    "hasIssuesEnabled", "hasProjectsEnabled", "hasSponsorshipsEnabled", "hasWikiEnabled",
    "isInOrganization", "isTemplate",
]
FEATURES = CLUSTER_NUMERIC + CLUSTER_FLAGS

TIME_COLUMNS = ["createdAt", "pushedAt", "updatedAt"]
