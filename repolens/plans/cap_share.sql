-- Count and percentage of all rows at the cap of 100 and above the third quartile.
WITH q AS (SELECT quantile_cont(contributors, 0.75) AS q3, count(*) AS n FROM repo_flat)
SELECT 'eq_100' AS rule, 100.0 AS threshold, CAST(count_if(contributors = 100) AS BIGINT) AS n,
       100.0 * count_if(contributors = 100) / nullif(any_value(q.n), 0) AS pct
FROM repo_flat, q
UNION ALL
SELECT 'gt_q3', any_value(q.q3), CAST(count_if(contributors > q.q3) AS BIGINT),
       100.0 * count_if(contributors > q.q3) / nullif(any_value(q.n), 0)
FROM repo_flat, q
