"""Column expressions for ids, timestamps, JSON and lookups, using built-in Spark functions."""
