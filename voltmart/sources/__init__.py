"""Readers for extracts and for job parameter records."""
