"""Data sources and sinks: input folders, streams, published tables and scratch storage."""
