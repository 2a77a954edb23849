SELECT series_id, max(ts) FILTER (WHERE r = 60) AS ts, list(value ORDER BY r) AS "values"
FROM (SELECT series_id, ts, value, row_number() OVER (PARTITION BY series_id ORDER BY ts, point_id) AS r
      FROM (SELECT DISTINCT point_id, series_id, ts, value FROM series_points WHERE value IS NOT NULL))
WHERE r <= 60 GROUP BY series_id HAVING count(*) = 60
