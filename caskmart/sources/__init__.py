"""Schemas, readers and table sinks."""
