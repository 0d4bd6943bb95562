-- Mean, median and sample deviation of each calendar month's counts across years.
WITH created AS (SELECT CASE WHEN createdAt IS NULL OR regexp_matches(createdAt, '^\s|\s$') THEN NULL WHEN regexp_matches(createdAt, '^[0-9]+$') AND length(createdAt) BETWEEN 13 AND 15 THEN make_timestamp(CAST(createdAt AS BIGINT) * 1000) WHEN regexp_matches(createdAt, '^[0-9]+$') AND length(createdAt) < 13 THEN make_timestamp(CAST(createdAt AS BIGINT) * 1000000) WHEN regexp_matches(createdAt, '^[0-9]+$') THEN NULL ELSE try_strptime(createdAt, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS created_at FROM repo_flat),
counts AS (
    SELECT date_trunc('month', created_at) AS m, count(*) AS n FROM created WHERE created_at IS NOT NULL GROUP BY 1
), monthly AS (
    SELECT CAST(last_day(g.m) AS DATE) AS month_end, CAST(coalesce(c.n, 0) AS BIGINT) AS n
    FROM (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM counts) AS g
    LEFT JOIN counts c ON c.m = g.m
)
SELECT CAST(month(month_end) AS INTEGER) AS month, monthname(month_end) AS month_name, CAST(count(*) AS BIGINT) AS "values",
       avg(n) AS mean, quantile_cont(n, 0.5) AS median, stddev_samp(n) AS std
FROM monthly GROUP BY 1, 2
