-- Rows of the whole table strictly above every sequential-trim upper fence.
WITH s0 AS (SELECT * FROM repo_flat),
f1 AS (SELECT quantile_cont(stargazerCount, 0.25) - 3 * (quantile_cont(stargazerCount, 0.75) - quantile_cont(stargazerCount, 0.25)) AS lo, quantile_cont(stargazerCount, 0.75) + 3 * (quantile_cont(stargazerCount, 0.75) - quantile_cont(stargazerCount, 0.25)) AS hi FROM s0),
s1 AS (SELECT s0.* FROM s0, f1 WHERE s0.stargazerCount BETWEEN f1.lo AND f1.hi),
f2 AS (SELECT quantile_cont(forkCount, 0.25) - 3 * (quantile_cont(forkCount, 0.75) - quantile_cont(forkCount, 0.25)) AS lo, quantile_cont(forkCount, 0.75) + 3 * (quantile_cont(forkCount, 0.75) - quantile_cont(forkCount, 0.25)) AS hi FROM s1),
s2 AS (SELECT s1.* FROM s1, f2 WHERE s1.forkCount BETWEEN f2.lo AND f2.hi),
f3 AS (SELECT quantile_cont(diskUsage, 0.25) - 3 * (quantile_cont(diskUsage, 0.75) - quantile_cont(diskUsage, 0.25)) AS lo, quantile_cont(diskUsage, 0.75) + 3 * (quantile_cont(diskUsage, 0.75) - quantile_cont(diskUsage, 0.25)) AS hi FROM s2),
s3 AS (SELECT s2.* FROM s2, f3 WHERE s2.diskUsage BETWEEN f3.lo AND f3.hi),
f4 AS (SELECT quantile_cont(contributors, 0.25) - 3 * (quantile_cont(contributors, 0.75) - quantile_cont(contributors, 0.25)) AS lo, quantile_cont(contributors, 0.75) + 3 * (quantile_cont(contributors, 0.75) - quantile_cont(contributors, 0.25)) AS hi FROM s3),
s4 AS (SELECT s3.* FROM s3, f4 WHERE s3.contributors BETWEEN f4.lo AND f4.hi),
f5 AS (SELECT quantile_cont(issues, 0.25) - 3 * (quantile_cont(issues, 0.75) - quantile_cont(issues, 0.25)) AS lo, quantile_cont(issues, 0.75) + 3 * (quantile_cont(issues, 0.75) - quantile_cont(issues, 0.25)) AS hi FROM s4),
s5 AS (SELECT s4.* FROM s4, f5 WHERE s4.issues BETWEEN f5.lo AND f5.hi),
f6 AS (SELECT quantile_cont(forks, 0.25) - 3 * (quantile_cont(forks, 0.75) - quantile_cont(forks, 0.25)) AS lo, quantile_cont(forks, 0.75) + 3 * (quantile_cont(forks, 0.75) - quantile_cont(forks, 0.25)) AS hi FROM s5),
s6 AS (SELECT s5.* FROM s5, f6 WHERE s5.forks BETWEEN f6.lo AND f6.hi),
f7 AS (SELECT quantile_cont(assignableUsers, 0.25) - 3 * (quantile_cont(assignableUsers, 0.75) - quantile_cont(assignableUsers, 0.25)) AS lo, quantile_cont(assignableUsers, 0.75) + 3 * (quantile_cont(assignableUsers, 0.75) - quantile_cont(assignableUsers, 0.25)) AS hi FROM s6),
s7 AS (SELECT s6.* FROM s6, f7 WHERE s6.assignableUsers BETWEEN f7.lo AND f7.hi),
f8 AS (SELECT quantile_cont(deployments, 0.25) - 3 * (quantile_cont(deployments, 0.75) - quantile_cont(deployments, 0.25)) AS lo, quantile_cont(deployments, 0.75) + 3 * (quantile_cont(deployments, 0.75) - quantile_cont(deployments, 0.25)) AS hi FROM s7),
s8 AS (SELECT s7.* FROM s7, f8 WHERE s7.deployments BETWEEN f8.lo AND f8.hi),
f9 AS (SELECT quantile_cont(environments, 0.25) - 3 * (quantile_cont(environments, 0.75) - quantile_cont(environments, 0.25)) AS lo, quantile_cont(environments, 0.75) + 3 * (quantile_cont(environments, 0.75) - quantile_cont(environments, 0.25)) AS hi FROM s8),
s9 AS (SELECT s8.* FROM s8, f9 WHERE s8.environments BETWEEN f9.lo AND f9.hi),
f10 AS (SELECT quantile_cont(milestones, 0.25) - 3 * (quantile_cont(milestones, 0.75) - quantile_cont(milestones, 0.25)) AS lo, quantile_cont(milestones, 0.75) + 3 * (quantile_cont(milestones, 0.75) - quantile_cont(milestones, 0.25)) AS hi FROM s9),
s10 AS (SELECT s9.* FROM s9, f10 WHERE s9.milestones BETWEEN f10.lo AND f10.hi),
f11 AS (SELECT quantile_cont(releases, 0.25) - 3 * (quantile_cont(releases, 0.75) - quantile_cont(releases, 0.25)) AS lo, quantile_cont(releases, 0.75) + 3 * (quantile_cont(releases, 0.75) - quantile_cont(releases, 0.25)) AS hi FROM s10),
s11 AS (SELECT s10.* FROM s10, f11 WHERE s10.releases BETWEEN f11.lo AND f11.hi),
f12 AS (SELECT quantile_cont(pullRequests, 0.25) - 3 * (quantile_cont(pullRequests, 0.75) - quantile_cont(pullRequests, 0.25)) AS lo, quantile_cont(pullRequests, 0.75) + 3 * (quantile_cont(pullRequests, 0.75) - quantile_cont(pullRequests, 0.25)) AS hi FROM s11),
s12 AS (SELECT s11.* FROM s11, f12 WHERE s11.pullRequests BETWEEN f12.lo AND f12.hi),
f13 AS (SELECT quantile_cont(watchers, 0.25) - 3 * (quantile_cont(watchers, 0.75) - quantile_cont(watchers, 0.25)) AS lo, quantile_cont(watchers, 0.75) + 3 * (quantile_cont(watchers, 0.75) - quantile_cont(watchers, 0.25)) AS hi FROM s12),
s13 AS (SELECT s12.* FROM s12, f13 WHERE s12.watchers BETWEEN f13.lo AND f13.hi)
SELECT r.repo_id FROM repo_flat r, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, f12, f13
WHERE r.stargazerCount > f1.hi AND r.forkCount > f2.hi AND r.diskUsage > f3.hi AND r.contributors > f4.hi AND r.issues > f5.hi AND r.forks > f6.hi AND r.assignableUsers > f7.hi AND r.deployments > f8.hi AND r.environments > f9.hi AND r.milestones > f10.hi AND r.releases > f11.hi AND r.pullRequests > f12.hi AND r.watchers > f13.hi
