"""Encode text as token ids using a `tokenizers` vocabulary file."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from holdfast.llm.batches import to_binary_array, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
TEXT_BYTES_PER_CALL = 4 << 20
MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 500
_PROBE_TEXT = (
    " It's 12 345  New York,\n\n é ü \t of the (x) 'll . U.S.A., e.g... ok?! 日本 語 "
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Encodes batches of texts inside Spark tasks, appending `end_id` to each text.

    The vocabulary file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = WordCachingTokenizer(worker_state["definition"])
        ids, ends = worker_state["encoder"].encode(texts)
        # The cache is copied as it grows, and Arrow would otherwise retain the memory of all earlier copies.
        pa.default_memory_pool().release_unused()
        return (
            np.insert(ids, ends, self._end_id).astype(ID_TYPE, copy=False),
            np.diff(ends, prepend=0) + 1,
        )


class WordCachingTokenizer:
    """Wraps a tokenizer with a cache so that each distinct word is tokenized only once.

    The ids match the wrapped tokenizer's as long as no token spans a word and the following space, comma or full
    stop. If a probe text shows otherwise, whole texts are tokenized instead. A full cache evicts its newer half,
    since the older half contains the common words.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.binary())
        self.by_words = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self.by_words = self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the end offset of each text's ids."""
        texts = pa.concat_arrays([texts.cast(pa.large_string())])
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data = texts.buffers()[2] or pa.py_buffer(b"")
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        is_boundary[text_offsets] = True
        if self.by_words:
            is_boundary[_word_ends(np.frombuffer(data, np.uint8, text_offsets[-1]))] = (
                True
            )
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_string(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), data],
        )
        dict_array = pc.dictionary_encode(words)
        encoded = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        id_offsets = (
            lengths_to_offsets(pc.binary_length(encoded).to_numpy()) // ID_TYPE.itemsize
        )
        ids = np.frombuffer(encoded.buffers()[2] or b"", np.uint32, id_offsets[-1])
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets[1:])]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, tokenizing any cache misses. `words` must be distinct."""
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        id_batches = [
            self._tokenize(new_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *id_batches])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())


def _word_ends(utf8: np.ndarray) -> np.ndarray:
    """Return byte offsets of commas and full stops after an ASCII letter, and of spaces known not to follow whitespace.

    Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
    """
    spaces = np.flatnonzero(utf8[3:] == ord(" ")) + 3
    prev_bytes = utf8[spaces - 1]
    spaces = spaces[
        ((prev_bytes > 0x20) & (prev_bytes < 0x7F))
        | (utf8[spaces - 2] > 0xC2)
        | (utf8[spaces - 3] > 0xE3)
    ]
    punctuation = np.flatnonzero((utf8[1:] == ord(",")) | (utf8[1:] == ord("."))) + 1
    prev_lowercase = utf8[punctuation - 1] | 0x20
    return np.concatenate(
        [
            spaces,
            punctuation[(prev_lowercase >= ord("a")) & (prev_lowercase <= ord("z"))],
        ]
    )
