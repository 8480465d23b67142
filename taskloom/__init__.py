"""Batch and streaming Spark jobs over the tables of a multi-tenant task service."""

__version__ = "0.1.0"
