SELECT file_name, CAST(line_ordinal // 100 AS INTEGER) AS label, count(*) AS n
FROM ({corpus_series}) GROUP BY 1, 2
