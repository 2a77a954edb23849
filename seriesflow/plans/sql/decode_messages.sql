SELECT partition, "offset", key, CASE WHEN outcome = 'valid' THEN nums END AS "values" FROM ({message_outcomes})
