"""Declared schemas, table readers, output tables and shared scratch space."""
