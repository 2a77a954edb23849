-- Non-blank corpus lines parsed into numbers, numbered within their file.
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS line_ordinal,
       list_transform(string_split_regex(s, '[ \t\r]+'), lambda x: CAST(x AS DOUBLE)) AS "values"
FROM (SELECT file_name, line_no, regexp_replace(raw, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS s
      FROM corpus_lines)
WHERE s <> ''
