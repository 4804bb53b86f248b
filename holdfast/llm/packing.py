"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Pieces are ranked once by descending length, and a sequence's ID is the rank of its first piece. A gap is the free
space in a sequence. Each superstep adds the next length class, halving the minimum eligible length, and then

1. range-sorts the pending pieces and the gaps together by descending size;
2. computes a parallel prefix sum over that order, adding gap sizes and subtracting piece sizes. Free space behaves
   like a stack, so a piece has the same `level` as its successor: the smallest gap that fits it and has not been
   consumed by longer pieces;
3. shuffles each band of levels to one task, which resolves conflicts by rank: the first piece gets the gap, the next
   gets the best fit remaining in the band, and a piece with no fit is deferred to the next superstep;
4. stages the remaining gaps, including those of new sequences opened when the stack was empty.

Only one sum per partition is collected to the driver. Items of a given size cross a band only once, so a band's row
count is bounded by its width and the capacity, no matter how many pieces have the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.encoding import typed_literal
from holdfast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    positions_within_runs,
    slice_text_batches,
)
from holdfast.llm.tables import text_or_empty
from holdfast.llm.tokens import TEXT_BYTES_PER_CALL, TextEncoder
from holdfast.operators.ranking import rank_all
from holdfast.schemas import to_ddl
from holdfast.storage import empty_table, materialize, stage_parquet

BAND_SEQUENCES = 128
# After this many halvings of the capacity, all shorter pieces become eligible at once.
_LENGTH_CLASSES = 7
# An item is either a pending piece or a gap. For a gap, `rank` is the sequence ID.
_ITEM_SCHEMA = {"size": "bigint", "is_piece": "boolean", "rank": "bigint"}
_PLACEMENT_SCHEMA = {"rank": "bigint", "sequence_id": "bigint", "offset": "bigint"}


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it every `capacity` tokens if it exceeds that length.

    Returns doc_id, piece (zero-based), start (token offset in the document), length, and ids as little-endian 32-bit
    integers. Null or empty text produces only `end_id`. Input rows are not deduplicated.
    """
    encoder = TextEncoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, TEXT_BYTES_PER_CALL):
            token_ids, token_counts = encoder.encode(batch["text"])
            n_pieces = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = positions_within_runs(n_pieces)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    ties: Sequence[str] = ("doc_id", "piece"),
    band_sequences: int = BAND_SEQUENCES,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling each sequence contiguously from 0.

    Raises ValueError if a `length` is null or outside 1 to `capacity`. The `ties` columns break ties between equal
    lengths, so the result does not depend on the cluster. Existing `sequence_id` and `offset` columns are replaced,
    and all others are preserved. A band spans `band_sequences * capacity` tokens; wider bands resolve more conflicts
    per superstep.
    """
    size = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("bigint")
    )
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), size.alias("size")
    )
    # Materialize first, because a range sort reads its input twice.
    ranked = rank_all(
        materialize(rows),
        [F.desc("size"), *[F.col("row")[name] for name in ties]],
        "rank",
    )
    items = stage_parquet(
        ranked.select("size", F.lit(True).alias("is_piece"), "rank"), "pieces"
    )
    placements = _best_fit(items, capacity, band_sequences * capacity)
    return ranked.join(placements.hint("merge"), "rank").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces with `ids` into one row per sequence_id: doc_ids, offsets and concatenated ids."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def with_levels(items: DataFrame) -> DataFrame:
    """Add `level`: the total size of gaps up to and including each item, minus that of the pieces before it."""

    def add_local_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            deltas = batch["rise"].to_numpy()
            yield batch.append_column(
                "level", pa.array(total + np.cumsum(deltas) - np.minimum(deltas, 0))
            )
            total += deltas.sum()

    ordered = items.orderBy(F.desc("size"), "is_piece", "rank").selectExpr(
        *_ITEM_SCHEMA, "if(is_piece, -size, size) AS rise"
    )
    local_levels = ordered.mapInArrow(
        add_local_levels, f"{to_ddl(_ITEM_SCHEMA)}, rise bigint, level bigint"
    )
    local_levels = stage_parquet(
        local_levels.withColumn("part", F.spark_partition_id()), "sweep"
    )
    totals = dict(local_levels.groupBy("part").sum("rise").collect())
    offsets = list(
        accumulate(
            (totals.get(partition, 0) for partition in range(max(totals, default=0))),
            initial=0,
        )
    )
    return local_levels.select(
        *_ITEM_SCHEMA,
        (F.col("level") + typed_literal(offsets, "array<bigint>")[F.col("part")]).alias(
            "level"
        ),
    )


def _best_fit(items: DataFrame, capacity: int, band_tokens: int) -> DataFrame:
    """Return a placement for every rank. Each superstep places the longest pending piece, so the loop terminates."""
    placements = empty_table(items.sparkSession, _PLACEMENT_SCHEMA)
    size_cutoffs = (
        (capacity >> halvings) + 1 for halvings in range(1, _LENGTH_CLASSES + 1)
    )
    while True:
        min_size, max_size = (
            items.filter("is_piece").agg(F.min("size"), F.max("size")).first()
        )
        if max_size is None:
            return placements
        if min_size == 0:
            raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
        is_eligible = F.col("size") >= max(
            min_size, next((cutoff for cutoff in size_cutoffs if cutoff <= max_size), 1)
        )
        bands = with_levels(items.filter(is_eligible)).withColumn(
            "band", F.floor((F.col("level") - 1) / band_tokens)
        )
        packed = bands.groupBy("band").applyInArrow(
            lambda band: _pack_band(band, capacity),
            to_ddl(_ITEM_SCHEMA | _PLACEMENT_SCHEMA),
        )
        packed = stage_parquet(packed, "superstep")
        placements = placements.union(
            packed.filter(F.isnotnull("offset")).select(*_PLACEMENT_SCHEMA)
        )
        items = items.filter(~is_eligible).union(
            packed.filter(F.isnull("offset")).select(*_ITEM_SCHEMA)
        )


class _FreeSpaceIndex:
    """A band's open sequences, indexed by remaining capacity."""

    def __init__(self):
        self._sizes, self._sequences = [], {}

    def __iter__(self) -> Iterator[tuple[int, int]]:
        return (
            (size, sequence_id)
            for size in self._sizes
            for sequence_id in self._sequences[size]
        )

    def add(self, size: int, sequence_id: int) -> None:
        if size in self._sequences:
            self._sequences[size].append(sequence_id)
        elif size:
            insort(self._sizes, size)
            self._sequences[size] = [sequence_id]

    def take_successor(self, length: int) -> tuple[int, int] | None:
        """Pop the smallest gap that fits `length` tokens and return (size, sequence_id), or None if none fits."""
        index = bisect_left(self._sizes, length)
        if index == len(self._sizes):
            return None
        size = self._sizes[index]
        sequence_id = self._sequences[size].pop()
        if not self._sequences[size]:
            del self._sequences[size], self._sizes[index]
        return size, sequence_id


def _pack_band(band: pa.Table, capacity: int) -> pa.Table:
    """Pack one band and return its pieces and remaining gaps. Deferred pieces have a null placement."""
    band = band.sort_by(
        [("size", "descending"), ("is_piece", "ascending"), ("rank", "ascending")]
    )
    gaps, rows, min_level = _FreeSpaceIndex(), [], 0
    for size, is_piece, rank, level in zip(
        *(band[name].to_numpy().tolist() for name in (*_ITEM_SCHEMA, "level"))
    ):
        if not is_piece:
            gaps.add(size, rank)
            continue
        # A new minimum of the prefix sum means all preceding gaps are consumed, so the piece may open a sequence.
        new_sequence = (capacity, rank) if level - size < min_level else None
        min_level = min(min_level, level - size)
        if best_gap := gaps.take_successor(size) or new_sequence:
            free_space, sequence_id = best_gap
            gaps.add(free_space - size, sequence_id)
            rows.append((size, True, rank, sequence_id, capacity - free_space))
        else:
            rows.append((size, True, rank, None, None))
    rows += [(size, False, sequence_id, None, None) for size, sequence_id in gaps]
    fields = {
        name: pa.bool_() if dtype == "boolean" else pa.int64()
        for name, dtype in (_ITEM_SCHEMA | _PLACEMENT_SCHEMA).items()
    }
    return pa.table(dict(zip(fields, zip(*rows))), pa.schema(fields))
