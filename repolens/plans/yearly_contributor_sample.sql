-- Items of each year's REST search pages up to the first missing, failed or empty page, with the
-- contributor count of the repository (0 when it has no contributor pages).
WITH pages AS (
    SELECT DISTINCT landed_id, year, page, status, body FROM rest_search_pages
), sized AS (
    SELECT landed_id, year, page, status,
           CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.items')) = 'ARRAY'
                THEN json_array_length(json_extract(body, '$.items')) END AS n
    FROM pages
), stops AS (
    SELECT year, min(p) AS stop_page FROM (
        SELECT year, page AS p FROM sized WHERE NOT (status = 200 AND coalesce(n, 0) >= 1)
        UNION ALL
        SELECT s.year, s.page + 1 FROM sized s
        WHERE NOT EXISTS (SELECT 1 FROM sized t WHERE t.year = s.year AND t.page = s.page + 1)
        UNION ALL
        SELECT DISTINCT year, 1 FROM sized s WHERE NOT EXISTS (SELECT 1 FROM sized t WHERE t.year = s.year AND t.page = 1)
    ) AS c WHERE p >= 1 GROUP BY year
), kept AS (
    SELECT p.landed_id, p.year, json_extract(p.body, '$.items[*]') AS items
    FROM pages p JOIN stops s ON s.year = p.year WHERE p.page < s.stop_page
), items AS (
    SELECT landed_id, year, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_index FROM kept
), cpages AS (
    SELECT DISTINCT landed_id, reponame, page, status, body FROM contributor_pages
), csized AS (
    SELECT reponame, page, status,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
    FROM cpages
), cstops AS (
    SELECT reponame, min(p) AS stop_page FROM (
        SELECT reponame, page AS p FROM csized WHERE NOT (status = 200 AND coalesce(n, 0) >= 1)
        UNION ALL
        SELECT s.reponame, s.page + 1 FROM csized s
        WHERE NOT EXISTS (SELECT 1 FROM csized t WHERE t.reponame = s.reponame AND t.page = s.page + 1)
        UNION ALL
        SELECT DISTINCT reponame, 1 FROM csized s
        WHERE NOT EXISTS (SELECT 1 FROM csized t WHERE t.reponame = s.reponame AND t.page = 1)
    ) AS c WHERE p >= 1 GROUP BY reponame
), counts AS (
    SELECT st.reponame, coalesce(sum(CASE WHEN s.page < st.stop_page THEN s.n END), 0) AS contributors
    FROM cstops st JOIN csized s ON s.reponame = st.reponame GROUP BY st.reponame
)
SELECT i.landed_id, CAST(i.item_index AS INTEGER) AS item_index, i.year,
       json_extract_string(i.item, '$.owner.login') || '/' || json_extract_string(i.item, '$.name') AS reponame,
       CAST(coalesce(c.contributors, 0) AS BIGINT) AS contributors
FROM items i
LEFT JOIN counts c ON c.reponame = json_extract_string(i.item, '$.owner.login') || '/' || json_extract_string(i.item, '$.name')
