SELECT user_id AS series_id, max(ts) FILTER (WHERE r = 60) AS ts, list(value ORDER BY r) AS "values"
FROM (SELECT user_id, ts, value,
             row_number() OVER (PARTITION BY user_id
                                ORDER BY ts NULLS FIRST, event_id NULLS FIRST, value NULLS FIRST) AS r
      FROM events)
WHERE r <= 60 GROUP BY user_id HAVING count(*) = 60
