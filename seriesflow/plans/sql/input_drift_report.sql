SELECT day, series, mean, deviation, (mean - m) / s AS mean_shift, deviation / s AS deviation_ratio
FROM (SELECT CAST("timestamp" AS DATE) AS day, count(DISTINCT (partition, "offset")) AS series, avg(x) AS mean, stddev_pop(x) AS deviation
      FROM (SELECT partition, "offset", "timestamp", unnest(nums) AS x FROM ({message_outcomes}) WHERE outcome = 'valid') GROUP BY ALL)
CROSS JOIN (SELECT (SELECT weights[1] FROM model_params WHERE name = 'mean') AS m,
                   (SELECT weights[1] FROM model_params WHERE name = 'std') AS s)
