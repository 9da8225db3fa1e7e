"""Data sources and sinks: raw tables, topics, output tables and the SQL catalog."""
