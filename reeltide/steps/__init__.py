"""Standalone queries for each step of the three pipeline stages, for tracing data lineage."""
