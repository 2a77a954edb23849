SELECT partition, outcome, count(*) AS n FROM ({message_outcomes}) GROUP BY 1, 2
