-- Rows within the k = 1.5 contributor fences, or above the upper fence.
WITH q AS (SELECT quantile_cont(contributors, 0.25) AS q1, quantile_cont(contributors, 0.75) AS q3 FROM repo_flat),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT repo_id, CASE WHEN contributors > upper THEN 'above' ELSE 'within' END AS cohort
FROM repo_flat, f WHERE contributors >= lower
