"""Data sources and sinks: tables, JSON messages, Kafka topics and output folders."""
