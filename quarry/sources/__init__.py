"""Readers with declared schemas, parsers for raw text inputs, and table sinks."""
