-- Codes 0..m-1 of the distinct license names in code-point order; null is -1.
WITH codes AS (
    SELECT licenseInfo_name AS v, row_number() OVER (ORDER BY licenseInfo_name) - 1 AS code
    FROM (SELECT DISTINCT licenseInfo_name FROM repo_flat WHERE licenseInfo_name IS NOT NULL) AS d
)
SELECT r.repo_id, CAST(coalesce(c.code, -1) AS INTEGER) AS code
FROM repo_flat r LEFT JOIN codes c ON c.v = r.licenseInfo_name
