"""Readers: raw line tables, JSON document collections and data-folder tables."""
