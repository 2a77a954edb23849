WITH stats AS (SELECT avg(x) AS m, greatest(stddev_pop(x), 1e-5) AS s
               FROM (SELECT unnest("values") AS x FROM ({usable_pairs}) WHERE split = 'train'))
SELECT split, seq_no, label, list_transform("values", lambda x: (x - m) / s) AS "values"
FROM ({usable_pairs}) CROSS JOIN stats
