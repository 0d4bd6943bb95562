-- The fewest contributors with at least 80% of a repository's contributions.
WITH lists AS (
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
), pages AS (
    SELECT reponame, page, arg_min(body, landed_id) AS body FROM contributor_pages WHERE status = 200 GROUP BY 1, 2
), entries AS (
    SELECT reponame, page, unnest(from_json(body, '[{"id":"BIGINT","contributions":"BIGINT"}]')) AS e, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS spot
    FROM pages JOIN lists USING (reponame) WHERE complete AND contributors > 0 AND page BETWEEN 1 AND pages_used
), people AS (
    SELECT reponame, sum(coalesce(e.contributions, 0)) AS c FROM entries
    GROUP BY reponame, e.id, CASE WHEN e.id IS NULL THEN (page, spot) END
), summed AS (
    SELECT reponame, c, sum(c) OVER (PARTITION BY reponame) AS total,
           sum(c) OVER (PARTITION BY reponame ORDER BY c DESC ROWS UNBOUNDED PRECEDING) - c AS before
    FROM people
)
SELECT reponame, count(*) AS people, CAST(any_value(total) AS BIGINT) AS contributions,
       count(*) FILTER (WHERE before * 5 < total * 4) AS core_team,
       CASE WHEN any_value(total) > 0 THEN max(c) / any_value(total) END AS top_share
FROM summed GROUP BY reponame
