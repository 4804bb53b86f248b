"""Merge-on-read upserts on plain Parquet, with a cost that scales with the change size rather than the table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.skew import bloom_prefilter
from holdfast.schemas import Columns, to_ddl
from holdfast.storage import Folder, empty_table

MergeFunction = Callable[[DataFrame], DataFrame]


def sum_by_key(*key: str) -> MergeFunction:
    """Return a merge function that groups by `key` and sums all other columns."""
    return lambda df: df.groupBy(*key).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in key]
    )


@dataclass(frozen=True)
class MergedTable:
    """A keyed table stored as deltas from numbered batches, which `merge` reduces to one row per key.

    Each batch has its own folder and is committed when that folder is marked finished, so replaying it after
    a restart is idempotent. Every `fanout`-th batch compacts its predecessors, and likewise at each power of
    `fanout`, which keeps the number of folders to read logarithmic. Concurrent writers are not supported.
    """

    folder: Folder
    columns: Columns
    merge: MergeFunction
    fanout: int = 16

    def upsert(self, batch_id: int, changes_df: DataFrame) -> None:
        """Write a batch's changes, which must have at most one row per key."""
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * self.fanout) == 0:
            compaction_span *= self.fanout
        first_batch_id = batch_id + 1 - compaction_span
        changes_df = changes_df.select(*self.columns)
        if compaction_span > 1:
            parts_to_compact = [
                part for part in self._parts(batch_id) if part[0] >= first_batch_id
            ]
            changes_df = self.merge(self._rows(parts_to_compact).union(changes_df))
        part_folder = self._part_folder(first_batch_id, batch_id)
        part_folder.replace(changes_df)
        part_folder.mark_finished()

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batch IDs below `before` and semi-joined with `matching`.

        Stored rows are prefiltered against `matching` during the scan to avoid shuffling the full history.
        """
        parts = self._parts(before)
        df = self._rows(parts)
        if matching is not None:
            df = bloom_prefilter(df, matching).join(
                matching, matching.columns, "left_semi"
            )
        return (self.merge(df) if len(parts) > 1 else df).select(*self.columns)

    def next_batch_id(self) -> int:
        return max(
            (last_batch_id + 1 for _, last_batch_id in self._parts(None)), default=0
        )

    def superseded_folders(self) -> list[str]:
        """List folders a retention job can expire because neither reads nor a replay of the last batch need them."""
        required_parts = {*self._parts(None), *self._parts(self.next_batch_id() - 1)}
        return [
            self._part_folder(*part).path
            for part in self._finished()
            if part not in required_parts
        ]

    def _finished(self) -> list[tuple[int, int]]:
        return [
            tuple(map(int, name.split("-"))) for name in self.folder.finished_children()
        ]

    def _parts(self, before: int | None) -> list[tuple[int, int]]:
        """Return the (first, last) batch IDs of the fewest folders that cover each batch exactly once."""
        parts = []
        for first_batch_id, last_batch_id in sorted(
            self._finished(), key=lambda part: -part[1]
        ):
            if before is None or last_batch_id < before:
                parts.append((first_batch_id, last_batch_id))
                before = first_batch_id
        return parts

    def _part_folder(self, first_batch_id: int, last_batch_id: int) -> Folder:
        return self.folder / f"{first_batch_id:010d}-{last_batch_id:010d}"

    def _rows(self, parts: Sequence[tuple[int, int]]) -> DataFrame:
        if not parts:
            return empty_table(self.folder.spark, self.columns)
        paths = [self._part_folder(*part).path for part in parts]
        return self.folder.spark.read.schema(to_ddl(self.columns)).parquet(*paths)
