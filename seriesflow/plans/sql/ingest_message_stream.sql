SELECT partition, "offset", key, "timestamp", nums AS "values" FROM ({message_outcomes}) WHERE outcome = 'valid'
