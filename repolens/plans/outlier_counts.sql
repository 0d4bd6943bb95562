-- Rows outside either k = 1.5 contributor fence, and all the others.
WITH q AS (SELECT quantile_cont(contributors, 0.25) AS q1, quantile_cont(contributors, 0.75) AS q3 FROM repo_flat),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT any_value(lower) AS lower, any_value(upper) AS upper,
       CAST(count_if(contributors < lower OR contributors > upper) AS BIGINT) AS n_extreme,
       CAST(count(*) - count_if(contributors < lower OR contributors > upper) AS BIGINT) AS n_rest
FROM repo_flat, f
