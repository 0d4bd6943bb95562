-- 40 equal-width bins of contributors for all rows and for those above the third quartile.
WITH q AS (SELECT quantile_cont(contributors, 0.75) AS q3 FROM repo_flat),
vals AS (
    SELECT 'all' AS cohort, CAST(contributors AS DOUBLE) AS x FROM repo_flat WHERE contributors IS NOT NULL
    UNION ALL
    SELECT 'gt_q3', CAST(contributors AS DOUBLE) FROM repo_flat, q WHERE contributors > q.q3
), r AS (
    SELECT cohort, CASE WHEN max(x) = min(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN max(x) = min(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM vals GROUP BY cohort
), binned AS (
    SELECT v.cohort, least(CAST(floor((v.x - r.lo) / ((r.hi - r.lo) / 40)) AS INTEGER), 39) AS bin
    FROM vals v JOIN r ON r.cohort = v.cohort
), grid AS (
    SELECT cohort, lo, hi, unnest(generate_series(0, 39)) AS bin FROM r
)
SELECT g.cohort, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * (g.hi - g.lo) / 40 AS lower,
       CASE WHEN g.bin = 39 THEN g.hi ELSE g.lo + (g.bin + 1) * (g.hi - g.lo) / 40 END AS upper,
       CAST(count(b.bin) AS BIGINT) AS count
FROM grid g LEFT JOIN binned b ON b.cohort = g.cohort AND b.bin = g.bin
GROUP BY g.cohort, g.bin, g.lo, g.hi
