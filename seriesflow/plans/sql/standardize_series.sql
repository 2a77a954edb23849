SELECT series_id, label, list_transform("values", lambda x: (x - m) / s) AS "values"
FROM (SELECT DISTINCT ON (series_id) series_id, label, "values" FROM control_charts)
CROSS JOIN (SELECT (SELECT weights[1] FROM model_params WHERE name = 'mean') AS m,
                   (SELECT weights[1] FROM model_params WHERE name = 'std') AS s)
