"""Registry maintenance that writes: edits of the stored registry, each validated and committed whole."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators import registry as reg
from tidemark.plans.upkeep import with_dead_retired
from tidemark.sources.store import StoredTable


def register_tables(registry: StoredTable, entries: DataFrame) -> DataFrame:
    """Add or update registry entries (keyed by table_name); returns the registry as it is now.

    Entries that would break a registry constraint are refused with ValueError and nothing
    is written.
    """
    registry.rewrite(lambda rows: reg.upsert_entry(rows, entries))
    return registry.read()


def retire_dead_tables(registry: StoredTable, log: DataFrame, as_of: str, idle_days: int) -> DataFrame:
    """Mark tables without a load for `idle_days` deprecated; returns the registry as it is now."""
    registry.rewrite(lambda rows: with_dead_retired(rows, log, as_of, idle_days))
    return registry.read()
