"""Readers and writers for input tables, text files, scratch space and stored tables."""
