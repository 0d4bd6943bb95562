-- Population statistics of the enriched contributor counts (nulls skipped); no row when none remain.
WITH csv AS (
    SELECT Repository AS k, Contributors AS v FROM contributor_counts
    QUALIFY row_number() OVER (PARTITION BY Repository ORDER BY line_no DESC) = 1
), fb AS (
    SELECT owner.login || '/' || name AS k, contributors AS v FROM contributor_fallback
    QUALIFY row_number() OVER (PARTITION BY owner.login || '/' || name ORDER BY line_no DESC) = 1
), vals AS (
    SELECT CASE WHEN csv.k IS NOT NULL THEN csv.v ELSE fb.v END AS v
    FROM repositories r
    LEFT JOIN csv ON r.owner.login || '/' || r.name = csv.k
    LEFT JOIN fb ON r.owner.login || '/' || r.name = fb.k
    WHERE csv.k IS NOT NULL OR fb.k IS NOT NULL
)
SELECT CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       var_pop(v) AS variance, stddev_pop(v) AS std_dev, CAST(min(v) AS BIGINT) AS minimum,
       CAST(max(v) AS BIGINT) AS maximum, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
       quantile_cont(v, 0.75) AS q3
FROM vals
HAVING count(v) > 0
