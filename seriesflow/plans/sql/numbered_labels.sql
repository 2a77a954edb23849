-- Label files: one digit 0..5 after trimming white space, else null.
SELECT split, seq_no, CASE WHEN regexp_full_match(t, '[0-5]') THEN CAST(t AS INTEGER) END AS label
FROM (SELECT regexp_extract(path, '^charts/(train|validate|test)/labels/([0-9]+)\.csv$', 1) AS split,
             TRY_CAST(regexp_extract(path, '^charts/(train|validate|test)/labels/([0-9]+)\.csv$', 2) AS BIGINT) AS seq_no,
             regexp_replace(content, '^\s+|\s+$', '', 'g') AS t
      FROM label_files)
WHERE split <> '' AND seq_no IS NOT NULL
