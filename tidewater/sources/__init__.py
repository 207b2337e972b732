"""Readers: the project tables, text files, topics and generated rows."""
