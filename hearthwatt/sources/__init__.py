"""Data sources and sinks: input directories, Kafka topics, the warehouse and scratch storage."""
