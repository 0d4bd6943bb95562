-- Rows created per year, zero-filled from first to last year, labelled 31 December.
WITH created AS (SELECT CASE WHEN createdAt IS NULL OR regexp_matches(createdAt, '^\s|\s$') THEN NULL WHEN regexp_matches(createdAt, '^[0-9]+$') AND length(createdAt) BETWEEN 13 AND 15 THEN make_timestamp(CAST(createdAt AS BIGINT) * 1000) WHEN regexp_matches(createdAt, '^[0-9]+$') AND length(createdAt) < 13 THEN make_timestamp(CAST(createdAt AS BIGINT) * 1000000) WHEN regexp_matches(createdAt, '^[0-9]+$') THEN NULL ELSE try_strptime(createdAt, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS created_at FROM repo_flat),
counts AS (SELECT year(created_at) AS y, count(*) AS n FROM created WHERE created_at IS NOT NULL GROUP BY 1)
SELECT CAST(g.y AS INTEGER) AS year, make_date(CAST(g.y AS INTEGER), 12, 31) AS year_end, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT unnest(generate_series(min(y), max(y))) AS y FROM counts) AS g
LEFT JOIN counts c ON c.y = g.y
