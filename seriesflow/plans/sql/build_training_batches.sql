WITH train AS (SELECT * FROM ({chart_split}) WHERE split = 'train'),
stats AS (SELECT avg(x) AS m, greatest(stddev_pop(x), 1e-5) AS s FROM (SELECT unnest("values") AS x FROM train))
SELECT series_id, label, seq_no, seq_no // 10 AS batch_no, CAST(seq_no % 10 AS INTEGER) AS pos,
       list_transform("values", lambda x: (x - m) / s) AS "values"
FROM train CROSS JOIN stats
