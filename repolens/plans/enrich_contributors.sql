-- Each repository row with a contributor count: the CSV value when its key is there (last line
-- wins), else the fallback value even when null (last line wins), else the row is dropped.
WITH csv AS (
    SELECT Repository AS k, Contributors AS v FROM contributor_counts
    QUALIFY row_number() OVER (PARTITION BY Repository ORDER BY line_no DESC) = 1
), fb AS (
    SELECT owner.login || '/' || name AS k, contributors AS v FROM contributor_fallback
    QUALIFY row_number() OVER (PARTITION BY owner.login || '/' || name ORDER BY line_no DESC) = 1
), r AS (
    SELECT databaseId, owner.login || '/' || name AS reponame, stargazerCount FROM repositories
)
SELECT r.databaseId, r.reponame, r.stargazerCount,
       CASE WHEN csv.k IS NOT NULL THEN csv.v ELSE fb.v END AS contributors,
       CASE WHEN csv.k IS NOT NULL THEN 'csv' ELSE 'fallback' END AS source
FROM r
LEFT JOIN csv ON r.reponame = csv.k
LEFT JOIN fb ON r.reponame = fb.k
WHERE csv.k IS NOT NULL OR fb.k IS NOT NULL
