"""Sources and sinks: recorded input tables, file-backed topics, Kafka and persisted outputs."""
