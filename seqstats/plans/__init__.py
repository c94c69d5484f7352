"""Whole jobs over the raw tables, incremental jobs, and named query entry points."""
