-- Distinct UTC creation years.
SELECT DISTINCT CAST(year(created_at) AS INTEGER) AS year
FROM (SELECT CASE WHEN createdAt IS NULL OR regexp_matches(createdAt, '^\s|\s$') THEN NULL WHEN regexp_matches(createdAt, '^[0-9]+$') AND length(createdAt) BETWEEN 13 AND 15 THEN make_timestamp(CAST(createdAt AS BIGINT) * 1000) WHEN regexp_matches(createdAt, '^[0-9]+$') AND length(createdAt) < 13 THEN make_timestamp(CAST(createdAt AS BIGINT) * 1000000) WHEN regexp_matches(createdAt, '^[0-9]+$') THEN NULL ELSE try_strptime(createdAt, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS created_at FROM repo_flat) AS t
WHERE created_at IS NOT NULL
ORDER BY year
