-- At-cap (contributors = 100) and below-cap cohorts; others are absent.
SELECT repo_id, CASE WHEN contributors = 100 THEN 'eq_100' ELSE 'lt_100' END AS cohort
FROM repo_flat WHERE contributors <= 100
