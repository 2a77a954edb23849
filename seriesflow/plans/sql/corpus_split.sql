-- Corpus series labelled by position and split by md5 order of seed:file:ordinal.
SELECT file_name, line_ordinal, label, "values",
       CASE WHEN r < n * 3 // 4 THEN 'train' WHEN r < n * 3 // 4 + n * 3 // 20 THEN 'validate' ELSE 'test' END AS split,
       CASE WHEN r < n * 3 // 4 THEN r WHEN r < n * 3 // 4 + n * 3 // 20 THEN r - n * 3 // 4
            ELSE r - n * 3 // 4 - n * 3 // 20 END AS seq_no
FROM (SELECT *, CAST(line_ordinal // 100 AS INTEGER) AS label,
             row_number() OVER (ORDER BY md5('12345:' || file_name || ':' || CAST(line_ordinal AS VARCHAR)),
                                file_name, line_ordinal) - 1 AS r,
             count(*) OVER () AS n
      FROM ({corpus_series}))
