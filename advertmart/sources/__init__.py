"""Readers and writers: input tables, landing folders, the warehouse and SQL databases."""
