-- Small-team repositories of the archive that are in no harvested table and no ledger line.
WITH small AS (
    SELECT DISTINCT id FROM (
        SELECT year, repo.id AS id FROM archive_events WHERE type = 'CreateEvent' AND public AND repo.id IS NOT NULL
        GROUP BY 1, 2 HAVING count(DISTINCT actor.id) <= 3)
), met AS (
    SELECT databaseId AS id FROM repositories UNION SELECT repo_id FROM repo_flat
    UNION SELECT repo.id FROM archive_events
    WHERE repo.name IN (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') FROM seen_keys)
)
SELECT repo.id AS repo_id, arg_max(repo.name, (created_at, event_id)) FILTER (WHERE repo.name IS NOT NULL) AS reponame,
       count(DISTINCT event_id) AS events, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM archive_events
WHERE public AND repo.id IN (SELECT id FROM small) AND repo.id NOT IN (SELECT id FROM met WHERE id IS NOT NULL)
GROUP BY repo.id
