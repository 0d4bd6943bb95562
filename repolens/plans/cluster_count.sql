-- Distinct stand-in labels (repo_id mod 4) - 1 other than -1.
SELECT CAST(count(DISTINCT CASE WHEN repo_id % 4 - 1 <> -1 THEN repo_id % 4 - 1 END) AS BIGINT) AS n_clusters
FROM repo_flat
