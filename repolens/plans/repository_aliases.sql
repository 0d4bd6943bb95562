-- Repository ids appearing under more than one name, with the first and last name in code-point order.
WITH p AS (SELECT DISTINCT repo.id AS repo_id, repo.name AS name FROM archive_events
           WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL)
SELECT repo_id, CAST(count(*) AS BIGINT) AS names, min(name) AS first_name, max(name) AS last_name
FROM p GROUP BY repo_id HAVING count(*) > 1
