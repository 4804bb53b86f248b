"""Store a corpus as a single stream of token ids in `doc_id` order, split into Simple-8b encoded shards.

Each shard is one file that stores a range of documents as segments. A segment holds a few megabytes of whole
documents as encoded words and block offsets (see `simple8b`). Segments are written as uncompressed Parquet rows
so that Spark commits the shards: task retries leave no duplicates, and any file system is supported.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.encoding import typed_literal
from holdfast.llm import simple8b
from holdfast.llm.batches import to_binary_array, lengths_to_offsets, slice_text_batches
from holdfast.llm.tables import text_or_empty
from holdfast.llm.tokens import ID_TYPE, TEXT_BYTES_PER_CALL, TextEncoder
from holdfast.schemas import to_ddl
from holdfast.storage import Folder

SEGMENT_SCHEMA = {
    "shard": "bigint",
    "shard_offset": "bigint",
    "n_tokens": "bigint",
    "doc_ids": "array<bigint>",
    "doc_tokens": "array<bigint>",
    "words": "binary",
    "word_offsets": "array<bigint>",
    "escapes": "binary",
    "escape_offsets": "array<bigint>",
}
_WORD_TYPE = np.dtype("<u8")
# Keep row groups small and check their size after every row, because readers load a whole row group into memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame, target: Folder, tokenizer_path: str, end_id: int
) -> None:
    """Write the ids of every row, each followed by `end_id`, to a folder that does not exist yet.

    A null or empty text is `end_id` alone. Null ids come last, rows that share an id are ordered by a hash of their
    text, and a repeated row is written as often as it occurs.
    """
    encoder = TextEncoder(docs.sparkSession, tokenizer_path, end_id)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in slice_text_batches(batches, TEXT_BYTES_PER_CALL):
            ids, lengths = encoder.encode(batch["text"])
            encoded = simple8b.encode(ids)
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "shard_offset": [shard_offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "doc_tokens": [lengths],
                    "words": [encoded.words.astype(_WORD_TYPE).tobytes()],
                    "word_offsets": [encoded.word_offsets],
                    "escapes": [encoded.escapes.astype(_WORD_TYPE).tobytes()],
                    "escape_offsets": [encoded.escape_offsets],
                }
            )
            shard_offset += len(ids)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    ordered = texts.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sharded = ordered.withColumn("shard", F.spark_partition_id().cast("bigint"))
    sharded.mapInArrow(encode_segments, to_ddl(SEGMENT_SCHEMA)).write.options(
        **_PARQUET_OPTIONS
    ).parquet(target.path)


def read_token_files(source: Folder) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset), n_tokens and ids (little-endian uint32)."""
    segments = source.read(SEGMENT_SCHEMA)
    shard_sizes = dict(segments.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_starts = list(
        accumulate(
            (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
            initial=0,
        )
    )
    start = typed_literal(shard_starts, "array<bigint>")[F.col("shard")] + F.col(
        "shard_offset"
    )
    return segments.withColumn("start", start).mapInArrow(
        _decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_struct_array():
            encoded = simple8b.EncodedIds(
                np.frombuffer(segment["words"].as_buffer(), _WORD_TYPE),
                segment["word_offsets"].values.to_numpy(),
                np.frombuffer(segment["escapes"].as_buffer(), _WORD_TYPE),
                segment["escape_offsets"].values.to_numpy(),
            )
            offsets = lengths_to_offsets(segment["doc_tokens"].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": offsets[:-1] + segment["start"].as_py(),
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        simple8b.decode(encoded, 0, offsets[-1]).astype(
                            ID_TYPE, copy=False
                        ),
                        offsets,
                    ),
                }
            )
