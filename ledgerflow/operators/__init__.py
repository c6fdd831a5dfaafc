"""Reusable DataFrame operators built from Spark's own partitioning tools."""
