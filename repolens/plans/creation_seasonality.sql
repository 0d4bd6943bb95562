-- Calendar month x year table of monthly shares before 2024; null outside the series' span.
WITH created AS (SELECT CASE WHEN createdAt IS NULL OR regexp_matches(createdAt, '^\s|\s$') THEN NULL WHEN regexp_matches(createdAt, '^[0-9]+$') AND length(createdAt) BETWEEN 13 AND 15 THEN make_timestamp(CAST(createdAt AS BIGINT) * 1000) WHEN regexp_matches(createdAt, '^[0-9]+$') AND length(createdAt) < 13 THEN make_timestamp(CAST(createdAt AS BIGINT) * 1000000) WHEN regexp_matches(createdAt, '^[0-9]+$') THEN NULL ELSE try_strptime(createdAt, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS created_at FROM repo_flat),
counts AS (
    SELECT date_trunc('month', created_at) AS m, count(*) AS n FROM created WHERE created_at < TIMESTAMP '2024-01-01' GROUP BY 1
), monthly AS (
    SELECT CAST(last_day(g.m) AS DATE) AS month_end, CAST(coalesce(c.n, 0) AS BIGINT) AS n
    FROM (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM counts) AS g
    LEFT JOIN counts c ON c.m = g.m
),
shares AS (
    SELECT month_end, year(month_end) AS y, month(month_end) AS mo,
           100.0 * n / nullif(sum(n) OVER (PARTITION BY year(month_end)), 0) AS share
    FROM monthly
), grid AS (
    SELECT y, unnest(generate_series(1, 12)) AS mo FROM (SELECT DISTINCT y FROM shares) AS t
)
SELECT CAST(g.mo AS INTEGER) AS month, monthname(make_date(2000, CAST(g.mo AS INTEGER), 1)) AS month_name,
       CAST(g.y AS INTEGER) AS year, s.share
FROM grid g LEFT JOIN shares s ON s.y = g.y AND s.mo = g.mo
ORDER BY month, year
