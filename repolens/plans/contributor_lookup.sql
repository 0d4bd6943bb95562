-- One contributor count per CSV key: the value of its highest line_no, with the number of lines.
SELECT Repository,
       first(Contributors ORDER BY line_no DESC) AS Contributors,
       CAST(count(*) AS BIGINT) AS lines
FROM contributor_counts
GROUP BY Repository
