SELECT g.split, g.label, coalesce(c.n, 0) AS n
FROM (SELECT s.split, CAST(k.label AS INTEGER) AS label
      FROM (VALUES ('train'), ('validate'), ('test')) AS s(split), range(6) AS k(label)) AS g
LEFT JOIN (SELECT split, label, count(*) AS n FROM ({usable_pairs}) GROUP BY 1, 2) AS c USING (split, label)
