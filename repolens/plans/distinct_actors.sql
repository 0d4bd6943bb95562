-- Distinct non-null actors per (archive year, repository) among public CreateEvent rows.
SELECT year, repo.id AS repo_id, CAST(count(DISTINCT actor.id) AS BIGINT) AS contributor_count
FROM archive_events
WHERE type = 'CreateEvent' AND public = true
GROUP BY year, repo.id
