-- The three time columns parsed as UTC: ISO text, or digits as epoch milliseconds (13 or more
-- digits) or seconds; anything else, surrounding white space included, is null.
SELECT repo_id,
       CASE WHEN createdAt IS NULL OR regexp_matches(createdAt, '^\s|\s$') THEN NULL WHEN regexp_matches(createdAt, '^[0-9]+$') AND length(createdAt) BETWEEN 13 AND 15 THEN make_timestamp(CAST(createdAt AS BIGINT) * 1000) WHEN regexp_matches(createdAt, '^[0-9]+$') AND length(createdAt) < 13 THEN make_timestamp(CAST(createdAt AS BIGINT) * 1000000) WHEN regexp_matches(createdAt, '^[0-9]+$') THEN NULL ELSE try_strptime(createdAt, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS createdAt,
       CASE WHEN pushedAt IS NULL OR regexp_matches(pushedAt, '^\s|\s$') THEN NULL WHEN regexp_matches(pushedAt, '^[0-9]+$') AND length(pushedAt) BETWEEN 13 AND 15 THEN make_timestamp(CAST(pushedAt AS BIGINT) * 1000) WHEN regexp_matches(pushedAt, '^[0-9]+$') AND length(pushedAt) < 13 THEN make_timestamp(CAST(pushedAt AS BIGINT) * 1000000) WHEN regexp_matches(pushedAt, '^[0-9]+$') THEN NULL ELSE try_strptime(pushedAt, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS pushedAt,
       CASE WHEN updatedAt IS NULL OR regexp_matches(updatedAt, '^\s|\s$') THEN NULL WHEN regexp_matches(updatedAt, '^[0-9]+$') AND length(updatedAt) BETWEEN 13 AND 15 THEN make_timestamp(CAST(updatedAt AS BIGINT) * 1000) WHEN regexp_matches(updatedAt, '^[0-9]+$') AND length(updatedAt) < 13 THEN make_timestamp(CAST(updatedAt AS BIGINT) * 1000000) WHEN regexp_matches(updatedAt, '^[0-9]+$') THEN NULL ELSE try_strptime(updatedAt, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS updatedAt
FROM repo_flat
