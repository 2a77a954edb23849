SELECT avg(x) AS mean, greatest(stddev_pop(x), 1e-5) AS std, count(x) AS n
FROM (SELECT unnest("values") AS x FROM ({usable_pairs}) WHERE split = 'train')
