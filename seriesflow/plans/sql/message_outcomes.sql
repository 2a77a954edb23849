-- Every message judged: the first reason its payload is invalid, or 'valid'.
SELECT partition, "offset", key, "timestamp", nums,
       CASE WHEN payload IS NULL THEN 'null'
            WHEN regexp_full_match(stripped, '\s*') THEN 'empty'
            WHEN NOT list_bool_and(list_transform(nums, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'bad_number'
            WHEN len(nums) <> 60 THEN 'bad_length'
            ELSE 'valid' END AS outcome
FROM (SELECT *, list_transform(string_split(stripped, ','),
                               lambda f: TRY_CAST(regexp_extract(f, '^[ \t\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\r]*$', 1) AS DOUBLE)) AS nums
      FROM (SELECT partition, "offset", decode(key) AS key, "timestamp", decode(value) AS payload,
                   regexp_replace(decode(value), ',+$', '') AS stripped
            FROM messages))
