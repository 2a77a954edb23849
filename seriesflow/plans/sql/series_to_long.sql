SELECT series_id, CAST(generate_subscripts("values", 1) - 1 AS INTEGER) AS t, unnest("values") AS value
FROM (SELECT DISTINCT ON (series_id) series_id, "values" FROM control_charts)
