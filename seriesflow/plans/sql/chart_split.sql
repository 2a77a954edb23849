-- Valid charts split by md5 order of seed:series_id, exact 75/15/10 sizes.
SELECT series_id, label, "values",
       CASE WHEN r < n * 3 // 4 THEN 'train' WHEN r < n * 3 // 4 + n * 3 // 20 THEN 'validate' ELSE 'test' END AS split,
       CASE WHEN r < n * 3 // 4 THEN r WHEN r < n * 3 // 4 + n * 3 // 20 THEN r - n * 3 // 4
            ELSE r - n * 3 // 4 - n * 3 // 20 END AS seq_no
FROM (SELECT *, row_number() OVER (ORDER BY md5('12345:' || CAST(series_id AS VARCHAR)), series_id) - 1 AS r,
             count(*) OVER () AS n
      FROM ({valid_charts}))
