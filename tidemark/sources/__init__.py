"""Declared schemas, readers, writers and the workspace of the monitor's tables."""
