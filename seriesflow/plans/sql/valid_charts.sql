-- Charts with a class 0..5 and exactly 60 non-null values, copies once.
SELECT DISTINCT ON (series_id) series_id, label, "values" FROM control_charts
WHERE label BETWEEN 0 AND 5 AND len("values") = 60 AND list_count("values") = 60
