"""Tables that can be appended to, rewritten and read at the same time, on plain Parquet.

    <location>/pieces/piece=<id>/part=<name>/   rows, written once and never changed
    <location>/commits/                         one small file per commit

Rows count from the moment a commit names their piece. A commit is a single file, so it appears whole or not at
all; it may retire pieces in the same breath, which is how rows are replaced or moved to another part of the
table. A job that stops before its commit leaves the table as it was, and may simply run again.

Any number of jobs may append while one rewrites: the rewrite retires only the pieces it has read. Two rewrites at
once are refused where they are noticed, so schedule them one after another. Retired pieces stay on disk, unread,
until the operator removes them.

A keyed table deals its rows to buckets by a hash of their key, each a part of its own. A merge rewrites only the
buckets that the new rows fall into, so readers open one file per bucket however many batches were merged. A table
that grows with time can have buckets of its own for each period, so that merging new rows leaves old periods alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.sinks import path_exists, read_parquet_if_present

LIVE, ARCHIVE = "live", "archive"
COMMIT = "piece string, part string, live boolean, batch string"


@dataclass(frozen=True)
class StoredTable:
    spark: SparkSession
    location: str
    schema: T.StructType

    def begun_with(self, rows: DataFrame) -> StoredTable:
        """This table, holding `rows` if nothing was ever committed to it."""
        if not path_exists(self.spark, f"{self.location}/commits"):
            self.append(rows, batch="first")
        return self

    def rows_sql(self, part: str | None = LIVE) -> str:
        """A query of the rows that count whenever it runs, of one part or all, for views as well as for reading here."""
        columns = ", ".join(f"`{name}`" for name in self.schema.fieldNames())
        of_part = "true" if part is None else f"part = '{part}'"
        return f"""SELECT {columns} FROM parquet.`{self.location}/pieces` WHERE {of_part} AND array_contains((
            SELECT collect_list(concat(piece, part)) FROM (
                SELECT piece, part FROM parquet.`{self.location}/commits` WHERE {of_part} GROUP BY piece, part HAVING every(live))), concat(piece, part))"""

    def read(self, part: str | None = LIVE) -> DataFrame:
        return self.spark.sql(self.rows_sql(part))

    def _commits(self) -> DataFrame:
        found = read_parquet_if_present(self.spark, f"{self.location}/commits", COMMIT)
        return self.spark.createDataFrame([], COMMIT) if found is None else found

    def _commit(self, entries: list[tuple]) -> None:
        self.spark.createDataFrame(entries, COMMIT).coalesce(1).write.mode("append").parquet(f"{self.location}/commits")

    def pieces(self, part: str = LIVE) -> list[str]:
        """The names of the pieces whose rows count."""
        named = self._commits().where(F.col("part") == part).groupBy("piece").agg(F.every("live").alias("live"))
        return sorted(row["piece"] for row in named.where("live").collect())

    def _read_pieces(self, pieces: list[str], part: str) -> DataFrame:
        paths = [f"{self.location}/pieces/piece={piece}/part={part}" for piece in pieces]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame, batch: str | None = None, part: str = LIVE) -> DataFrame:
        """Add rows and return them as stored. Of several appends of one batch only the first counts."""
        if batch is not None:
            before = self._commits().where(F.col("batch") == batch).first()
            if before is not None:
                return self._read_pieces([before["piece"]], before["part"])
        piece = f"p-{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.location}/pieces/piece={piece}/part={part}")
        self._commit([(piece, part, True, batch)])
        return self._read_pieces([piece], part)

    def append_missing(self, rows: DataFrame, same: list[str]) -> None:
        """Add the rows that are not here yet, told by the columns `same`; a repeated or resumed run adds none twice."""
        here = self.read().select(*(F.col(name).alias(f"_here_{name}") for name in same))
        self.append(rows.join(here, [F.col(name).eqNullSafe(F.col(f"_here_{name}")) for name in same], "left_anti"))

    def rewrite(self, change: Callable[[DataFrame], DataFrame], moved: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Replace the live rows by change(rows), and add moved(rows) to the archive in the same commit."""
        old = self.pieces()
        rows, piece = self._read_pieces(old, LIVE), f"p-{uuid.uuid4().hex}"
        entries = [(piece, LIVE, True, None)] + [(name, LIVE, False, None) for name in old]
        parts = {LIVE: change(rows)}
        if moved is not None:
            parts[ARCHIVE] = moved(rows)
            entries.append((piece, ARCHIVE, True, None))
        for part, result in parts.items():
            result.select(*self.schema.fieldNames()).write.parquet(f"{self.location}/pieces/piece={piece}/part={part}")
        if not set(old) <= set(self.pieces()):
            raise RuntimeError(f"{self.location} was rewritten by another job meanwhile; run this one again")
        self._commit(entries)

    def merge(self, rows: DataFrame, keys: list[str], combine: Callable[[DataFrame], DataFrame], batch: str | None = None, buckets: int = 16,
              period: Column | None = None) -> None:
        """Bring new rows into a keyed table; `combine` makes one row per key of stored and new ones.

        A batch that was merged before changes nothing. `buckets` and `period`, a text that follows from the keys, are
        fixed when the table is first written.
        """
        commits = self._commits().checkpoint()
        if batch is not None and commits.where(F.col("batch") == batch).first() is not None:
            return
        bucket = F.format_string("b%04d", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
        if period is not None:
            bucket = F.concat_ws("-", period, bucket)
        new = rows.select(*self.schema.fieldNames()).checkpoint()
        touched = [row[0] for row in new.select(bucket.alias("part")).distinct().collect()]
        live = commits.where(F.col("part").isin(touched)).groupBy("piece", "part").agg(F.every("live").alias("live")).where("live").collect()
        for row in live:
            new = new.unionByName(self._read_pieces([row["piece"]], row["part"]))
        piece = f"p-{uuid.uuid4().hex}"
        combined = combine(new).select(*self.schema.fieldNames()).withColumn("part", bucket)
        combined.repartition(buckets, "part").write.partitionBy("part").parquet(f"{self.location}/pieces/piece={piece}")
        if touched:
            self._commit([(piece, part, True, batch) for part in touched] + [(row["piece"], row["part"], False, batch) for row in live])
