-- Distinct ledger keys, stripped of surrounding space, tab, CR and LF; blank lines dropped.
SELECT DISTINCT k AS reponame
FROM (SELECT trim(line, chr(32) || chr(9) || chr(13) || chr(10)) AS k FROM seen_keys) AS t
WHERE k <> ''
