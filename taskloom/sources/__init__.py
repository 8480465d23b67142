"""Data sources and sinks: input tables, published tables, dumps, JSON Lines and JDBC."""
