"""Composed reports and jobs."""
