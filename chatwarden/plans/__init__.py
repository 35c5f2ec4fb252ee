"""Batch jobs that write tables and reports that return a DataFrame."""
