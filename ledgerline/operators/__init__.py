"""Reusable DataFrame operators: ordered scans, profiles, joins, sketches and models."""
