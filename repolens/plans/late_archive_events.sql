-- Per shard label: distinct events, those created before the label's year, and their share.
WITH d AS (SELECT DISTINCT year, event_id, year(created_at) AS created_year FROM archive_events)
SELECT year, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(created_year < CAST(year AS INTEGER)) AS BIGINT) AS late,
       100.0 * count_if(created_year < CAST(year AS INTEGER)) / count(*) AS late_share
FROM d GROUP BY year
