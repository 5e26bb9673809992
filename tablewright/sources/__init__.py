"""Declared schemas, table readers and CSV loaders."""
