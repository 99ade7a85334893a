"""Incremental ingest of screen deliveries that land as files in a folder."""
