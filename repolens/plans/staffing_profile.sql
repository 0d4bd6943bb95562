-- Repositories observed and active, and developer-months, by age in months.
WITH pushes AS (
    SELECT DISTINCT repo.id AS repo_id, actor.id AS actor_id, year(created_at) * 12 + month(created_at) AS m
    FROM archive_events WHERE type = 'PushEvent' AND public AND repo.id IS NOT NULL AND actor.id IS NOT NULL
), born AS (
    SELECT repo_id, min(m) AS b, (SELECT max(m) FROM pushes) AS latest FROM pushes GROUP BY repo_id
), observed AS (
    SELECT age, count(*) AS observed FROM (SELECT unnest(range(latest - b + 1)) AS age FROM born) GROUP BY age
), active AS (
    SELECT m - b AS age, count(DISTINCT repo_id) AS active, count(*) AS developer_months FROM pushes JOIN born USING (repo_id) GROUP BY 1
)
SELECT CAST(age AS INT) AS age_months, observed, coalesce(active, 0) AS active, coalesce(developer_months, 0) AS developer_months,
       coalesce(developer_months, 0) / observed AS mean_team
FROM observed LEFT JOIN active USING (age)
