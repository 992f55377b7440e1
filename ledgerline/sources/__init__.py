"""Schemas, table readers and delivered-file parsing."""
