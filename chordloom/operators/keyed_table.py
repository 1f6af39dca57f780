"""A merge-on-read Parquet table that supports upserts without full rewrites."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, exists, lit, pmod
from pyspark.sql.types import StructType

from chordloom.operators.joins import skew_join
from chordloom.operators.ordering import first_per_group, top_n_per_group
from chordloom.sources.files import is_write_complete, list_directory
from chordloom.sources.output import JobOutput

_NUM_BUCKETS = 1 << 24
# Above this many buckets a filter would prune few pages, so lookups omit it.
_MAX_FILTERED_BUCKETS = 10_000


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, stored as numbered change sets and snapshots that compact them.

    The cost of an upsert is proportional to the rows it changes. Reads deduplicate by key, keeping the
    first row in ``precedence`` order and breaking ties by latest revision. If that row matches
    ``deleted``, it is a tombstone and the key is omitted. A revision is visible only once fully
    written, and rewriting it replaces it, so retrying a batch is idempotent.

    By default, every 16th revision compacts the last 16, every 256th the last 256, and so on, which
    keeps write amplification low. Rows are sorted by ``time_column``, or by a hash of the
    ``cluster_by`` columns, so that lookups can skip irrelevant row groups and pages.
    """

    output: JobOutput
    name: str
    schema: StructType | str
    key: Sequence[str]
    precedence: Sequence[Column] = ()
    deleted: Column | None = None
    time_column: str | None = None
    cluster_by: Sequence[str] = ()
    revisions_per_snapshot: int = 16

    def next_revision(self) -> int:
        latest = self._latest("changes")
        return 0 if latest is None else latest + 1

    def upsert(self, df: DataFrame, revision: int | None = None) -> DataFrame:
        """Write ``df`` as ``revision`` (the next one by default) and return the written rows."""
        revision = self.next_revision() if revision is None else revision
        written_df = self._store("changes", revision, df)
        if (revision + 1) % self.revisions_per_snapshot == 0 and self._latest(
            "snapshots"
        ) != revision:
            compacted_df = self._winners(
                self._candidates(revision, after=revision - self._span(revision))
            )
            snapshot_df = (
                compacted_df.orderBy(self.time_column, *self.key)
                if self.time_column
                else compacted_df
            )
            self._store("snapshots", revision, snapshot_df)
        return written_df

    def read(
        self,
        as_of: int | None = None,
        contested: str | None = None,
        **derived_cols: Column,
    ) -> DataFrame:
        """Return the current rows, or the rows as of revision ``as_of``.

        ``derived_cols`` are computed before deduplication, so a large column used only by them is not shuffled.
        ``contested`` names an optional flag column that marks keys with more than one stored row.
        """
        candidates = self._candidates(as_of).withColumns(derived_cols)
        if contested:
            # Two rows are enough to detect duplicates, and the limit still trims hot keys before the shuffle.
            top_two = top_n_per_group(
                candidates, contested, self.key, self._best_first(), 2
            )
            candidates = top_two.withColumn(
                contested, F.max(contested).over(Window.partitionBy(*self.key)) > 1
            )
        return self._current(candidates)

    def look_up(
        self, keys: DataFrame, as_of: int | None = None, reach: timedelta | None = None
    ) -> DataFrame:
        """Return the rows matching ``keys`` on a subset of the key columns, filtering before deduplication.

        ``reach`` is an optional tolerance: ``time_column`` values match if they differ by at most that much.
        """
        candidates = self._candidates(as_of)
        if self.time_column:
            time_range = keys.agg(
                *[
                    agg_func(self.time_column).cast("string")
                    for agg_func in (F.min, F.max)
                ]
            ).first()
            start, end = (
                lit(bound).cast(keys.schema[self.time_column].dataType)
                for bound in time_range
            )
            if reach is not None:
                start = start - lit(reach)
                end = end + lit(reach)
            candidates = candidates.filter(col(self.time_column).between(start, end))
        if self.cluster_by:
            buckets = [
                str(bucket)
                for (bucket,) in keys.select(self._bucket()).take(
                    _MAX_FILTERED_BUCKETS + 1
                )
            ]
            if len(buckets) <= _MAX_FILTERED_BUCKETS:
                candidates = candidates.filter(
                    f"_bucket IN ({', '.join(buckets) or 'NULL'})"
                )
        if reach is not None:
            return self._current(self._within_reach(candidates, keys, reach))
        return self._current(skew_join(candidates, keys, keys.columns, "left_semi"))

    def _within_reach(
        self, candidates: DataFrame, keys: DataFrame, reach: timedelta
    ) -> DataFrame:
        time = col(self.time_column)
        join_keys = keys.drop(self.time_column).columns
        lookup_times = keys.groupBy(*join_keys).agg(collect_set(time).alias("_moments"))
        is_in_range = exists(
            "_moments", lambda ts: time.between(ts - lit(reach), ts + lit(reach))
        )
        return (
            skew_join(candidates, lookup_times, join_keys)
            .filter(is_in_range)
            .select(*candidates.columns)
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.cluster_by), lit(_NUM_BUCKETS))

    def _store(self, kind: str, revision: int, df: DataFrame) -> DataFrame:
        if self.cluster_by:
            df = df.withColumn("_bucket", self._bucket())
            df = (
                df.orderBy("_bucket")
                if kind == "snapshots"
                else df.sortWithinPartitions("_bucket")
            )
        return self.output.table(self._part(kind, revision), df).drop("_bucket")

    def _span(self, revision: int) -> int:
        """Return the number of revisions compacted into the snapshot at ``revision``."""
        span = self.revisions_per_snapshot
        while span > 1 and (revision + 1) % (span * self.revisions_per_snapshot) == 0:
            span *= self.revisions_per_snapshot
        return span

    def _candidates(self, as_of: int | None, after: int = -1) -> DataFrame:
        """Read the fewest snapshots and change sets that cover the revision range, including superseded rows."""
        spark = self.output.spark
        snapshots = set(self._started("snapshots", as_of))
        parts, covered_from = [], math.inf
        for revision in sorted(
            snapshots.union(self._started("changes", as_of)), reverse=True
        ):
            if not after < revision < covered_from:
                continue
            if revision in snapshots and self._is_complete("snapshots", revision):
                parts.append(("snapshots", revision))
                covered_from = revision + 1 - self._span(revision)
            elif self._is_complete("changes", revision):
                parts.append(("changes", revision))
        empty_df = (
            spark.createDataFrame([], self.schema)
            .limit(0)
            .withColumn("_bucket", lit(0))
        )
        df = empty_df.withColumn("revision", lit(0))
        for kind, revision in parts:
            part_df = spark.read.schema(empty_df.schema).parquet(
                self.output.path(self._part(kind, revision))
            )
            df = df.unionByName(part_df.withColumn("revision", lit(revision)))
        return df

    def _best_first(self) -> list[Column]:
        return [*self.precedence, desc("revision")]

    def _winners(self, candidates: DataFrame) -> DataFrame:
        return first_per_group(candidates, self.key, self._best_first()).drop(
            "revision", "_bucket"
        )

    def _current(self, candidates: DataFrame) -> DataFrame:
        deduplicated_df = self._winners(candidates)
        return (
            deduplicated_df
            if self.deleted is None
            else deduplicated_df.filter(~self.deleted)
        )

    def _part(self, kind: str, revision: int) -> str:
        return f"{self.name}/{kind}/revision={revision}"

    def _is_complete(self, kind: str, revision: int) -> bool:
        return is_write_complete(
            self.output.spark, self.output.path(self._part(kind, revision))
        )

    def _started(self, kind: str, as_of: int | None) -> list[int]:
        names = list_directory(
            self.output.spark, self.output.path(f"{self.name}/{kind}")
        )
        revisions = [
            int(name.removeprefix("revision="))
            for name in names
            if name.startswith("revision=")
        ]
        return sorted(
            revision for revision in revisions if as_of is None or revision <= as_of
        )

    def _latest(self, kind: str, as_of: int | None = None) -> int | None:
        newest_first = reversed(self._started(kind, as_of))
        return next(
            (
                revision
                for revision in newest_first
                if self._is_complete(kind, revision)
            ),
            None,
        )
