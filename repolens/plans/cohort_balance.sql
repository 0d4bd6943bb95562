-- Sizes and shares of the at-cap and below-cap cohorts and whether they are imbalanced.
WITH c AS (SELECT count_if(contributors = 100) AS n1, count_if(contributors < 100) AS n2 FROM repo_flat)
SELECT CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2,
       coalesce(100.0 * n1 / nullif(n1 + n2, 0), 0.0) AS pct1, coalesce(100.0 * n2 / nullif(n1 + n2, 0), 0.0) AS pct2,
       coalesce(abs(n1 - n2) / nullif(CAST(n1 + n2 AS DOUBLE), 0) > 0.2, false) AS imbalanced
FROM c
