-- Per archive year, public repositories whose CreateEvent rows show at most three distinct actors.
SELECT year, CAST(count(*) AS BIGINT) AS repo_count
FROM (
    SELECT year, repo.id AS repo_id, count(DISTINCT actor.id) AS n
    FROM archive_events
    WHERE type = 'CreateEvent' AND public = true
    GROUP BY year, repo.id
) AS groups
WHERE n <= 3
GROUP BY year
ORDER BY year
