"""Readers: recorded tables, broker topics, catalog CSV, name lists, archives."""
