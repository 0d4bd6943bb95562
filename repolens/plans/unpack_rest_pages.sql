-- One (year, owner, name) row per item of landed REST search pages with status 200.
WITH pages AS (
    SELECT DISTINCT landed_id, year, page, status, body FROM rest_search_pages WHERE status = 200
), ok AS (
    SELECT landed_id, year, page, json_extract(body, '$.items[*]') AS items
    FROM pages WHERE json_type(json_extract(body, '$.items')) = 'ARRAY'
), items AS (
    SELECT landed_id, year, page, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_index FROM ok
)
SELECT landed_id, year, page, CAST(item_index AS INTEGER) AS item_index,
       json_extract_string(item, '$.owner.login') AS owner_login,
       json_extract_string(item, '$.name') AS name,
       json_extract_string(item, '$.owner.login') || '/' || json_extract_string(item, '$.name') AS reponame
FROM items
