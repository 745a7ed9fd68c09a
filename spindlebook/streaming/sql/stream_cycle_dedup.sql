-- Of copies that arrive together, the lowest seq is kept.
SELECT min(seq) AS seq, * EXCLUDE (seq)
FROM cycles
GROUP BY ALL
