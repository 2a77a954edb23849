SELECT file_name, line_ordinal, CAST(line_ordinal // 100 AS INTEGER) AS label FROM ({corpus_series})
