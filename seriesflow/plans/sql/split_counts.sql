SELECT s.split, coalesce(c.n, 0) AS n
FROM (VALUES ('train'), ('validate'), ('test')) AS s(split)
LEFT JOIN (SELECT split, count(*) AS n FROM ({corpus_split}) GROUP BY 1) AS c USING (split)
