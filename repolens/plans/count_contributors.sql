-- Contributors per repository: sum of contributor page lengths over pages 1, 2, ... up to the
-- first missing, empty or failed page.
WITH pages AS (
    SELECT DISTINCT landed_id, reponame, page, status, body FROM contributor_pages
), sized AS (
    SELECT reponame, page, status,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
    FROM pages
), stops AS (
    SELECT reponame, min(p) AS stop_page FROM (
        SELECT reponame, page AS p FROM sized WHERE NOT (status = 200 AND coalesce(n, 0) >= 1)
        UNION ALL
        SELECT s.reponame, s.page + 1 FROM sized s
        WHERE NOT EXISTS (SELECT 1 FROM sized t WHERE t.reponame = s.reponame AND t.page = s.page + 1)
        UNION ALL
        SELECT DISTINCT reponame, 1 FROM sized s
        WHERE NOT EXISTS (SELECT 1 FROM sized t WHERE t.reponame = s.reponame AND t.page = 1)
    ) AS c WHERE p >= 1 GROUP BY reponame
)
SELECT st.reponame,
       CAST(coalesce(sum(CASE WHEN s.page < st.stop_page THEN s.n END), 0) AS BIGINT) AS contributors,
       CAST(st.stop_page - 1 AS BIGINT) AS pages_used,
       coalesce(bool_or(s.page = st.stop_page AND s.status = 200 AND s.n = 0), false) AS complete
FROM stops st JOIN sized s ON s.reponame = st.reponame
GROUP BY st.reponame, st.stop_page
