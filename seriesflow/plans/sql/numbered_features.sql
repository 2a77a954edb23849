-- Feature files: split and number from the path, one number per non-empty line.
SELECT split, seq_no, CASE WHEN list_count(nums) = len(nums) THEN nums END AS "values", modified_at
FROM (SELECT regexp_extract(path, '^charts/(train|validate|test)/features/([0-9]+)\.csv$', 1) AS split,
             TRY_CAST(regexp_extract(path, '^charts/(train|validate|test)/features/([0-9]+)\.csv$', 2) AS BIGINT) AS seq_no,
             list_transform(
               list_filter(list_transform(string_split(content, chr(10)),
                                          lambda x: regexp_replace(x, '^[ \t\r]+|[ \t\r]+$', '', 'g')), lambda x: x <> ''),
               lambda x: CASE WHEN isfinite(TRY_CAST(regexp_extract(x, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)$', 1) AS DOUBLE))
                         THEN TRY_CAST(regexp_extract(x, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)$', 1) AS DOUBLE) END) AS nums,
             modified_at
      FROM feature_files)
WHERE split <> '' AND seq_no IS NOT NULL
