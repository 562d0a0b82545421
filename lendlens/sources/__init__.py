"""Readers, ingest rules and sinks for the lending-book tables."""
