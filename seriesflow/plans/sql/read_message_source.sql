SELECT key, value, topic, partition, "offset", "timestamp", timestampType FROM messages
