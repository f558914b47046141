"""Readers and parsers for the raw inputs, plus Kafka and JDBC connectors."""

from clickstream.sources.tables import read_table, read_text_lines

__all__ = ["read_table", "read_text_lines"]
