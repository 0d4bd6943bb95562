-- Cohorts above and at-or-below the interpolated third quartile of contributors.
WITH q AS (SELECT quantile_cont(contributors, 0.75) AS q3 FROM repo_flat)
SELECT repo_id, CASE WHEN contributors > q3 THEN 'gt_q3' ELSE 'le_q3' END AS cohort, q3
FROM repo_flat, q WHERE contributors IS NOT NULL
