"""Readers and writers: typed tables, raw delimited text, JSON lines, catalog tables."""
