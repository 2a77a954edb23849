SELECT series_id, count(value) AS n_values, count(*) - count(value) AS n_null,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT point_id, series_id, ts, value FROM series_points)
GROUP BY series_id HAVING count(value) < 60
