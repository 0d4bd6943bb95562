-- Additive decomposition with a 2x12 centred moving average and centred phase means.
WITH created AS (SELECT CASE WHEN createdAt IS NULL OR regexp_matches(createdAt, '^\s|\s$') THEN NULL WHEN regexp_matches(createdAt, '^[0-9]+$') AND length(createdAt) BETWEEN 13 AND 15 THEN make_timestamp(CAST(createdAt AS BIGINT) * 1000) WHEN regexp_matches(createdAt, '^[0-9]+$') AND length(createdAt) < 13 THEN make_timestamp(CAST(createdAt AS BIGINT) * 1000000) WHEN regexp_matches(createdAt, '^[0-9]+$') THEN NULL ELSE try_strptime(createdAt, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS created_at FROM repo_flat),
counts AS (
    SELECT date_trunc('month', created_at) AS m, count(*) AS n FROM created WHERE created_at IS NOT NULL GROUP BY 1
), monthly AS (
    SELECT CAST(last_day(g.m) AS DATE) AS month_end, CAST(coalesce(c.n, 0) AS BIGINT) AS n
    FROM (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM counts) AS g
    LEFT JOIN counts c ON c.m = g.m
),
idx AS (SELECT month_end, CAST(n AS DOUBLE) AS x, row_number() OVER (ORDER BY month_end) - 1 AS t,
               count(*) OVER () AS n_periods FROM monthly),
tr AS (
    SELECT *, CASE WHEN t >= 6 AND t + 6 <= n_periods - 1 THEN
              (sum(x) OVER (ORDER BY t ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
               - 0.5 * lag(x, 6) OVER (ORDER BY t) - 0.5 * lead(x, 6) OVER (ORDER BY t)) / 12.0 END AS trend
    FROM idx WHERE n_periods >= 24
), ph AS (
    SELECT t % 12 AS phase, avg(x - trend) AS m FROM tr GROUP BY 1
), seas AS (
    SELECT phase, m - avg(m) OVER () AS seasonal FROM ph
)
SELECT tr.month_end, tr.x AS observed, tr.trend, s.seasonal,
       CASE WHEN tr.trend IS NOT NULL THEN tr.x - tr.trend - s.seasonal END AS residual
FROM tr JOIN seas s ON s.phase = tr.t % 12
