"""Whole jobs over the project tables: each takes ``(spark, root)``, where
``root`` is the folder holding the tables, and returns a DataFrame."""
