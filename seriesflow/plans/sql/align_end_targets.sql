SELECT series_id, t, value,
       CASE WHEN t = 59 THEN list_transform(range(6), lambda k: CAST(CASE WHEN k = label THEN 1 ELSE 0 END AS INTEGER))
            ELSE CAST([0, 0, 0, 0, 0, 0] AS INTEGER[]) END AS target,
       CAST(CASE WHEN t = 59 THEN 1 ELSE 0 END AS INTEGER) AS mask
FROM (SELECT series_id, label, CAST(generate_subscripts("values", 1) - 1 AS INTEGER) AS t,
             unnest("values") AS value FROM ({valid_charts}))
