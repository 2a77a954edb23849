SELECT topic, partition, "offset", decode(key) AS key, decode(value) AS value, "timestamp" FROM messages
