"""Data sources and sinks: tables, topics, message formats and persisted state."""
