"""Decode encodings that can obfuscate text, tracking the source offsets of each character."""

import binascii
import bz2
import lzma
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import zstandard

# Percent escapes; \u, \x and HTML numeric escapes; full-width forms, also as UTF-8 bytes; zero-width characters.
_ESCAPE = re.compile(
    r"%(?P<url>[0-9A-Fa-f]{2})"
    r"|\\u(?P<u>[0-9A-Fa-f]{4})|\\x(?P<x>[0-9A-Fa-f]{2})|&#[xX](?P<entity>[0-9A-Fa-f]{1,4});"
    r"|&#(?P<decimal>[0-9]{1,5});"
    r"|(?P<wide>[\uff01-\uff5e])|(?P<wide_bytes>\xef[\xbc\xbd][\x80-\xbf])"
    r"|[\u200b-\u200d\u2060\ufeff]|\xe2\x80[\x8b-\x8d]"
)
_ESCAPE_START = re.compile(r"[%\\&\xbc\xbd\x80\u200b-\u200d\u2060\ufeff\uff01-\uff5e]")
# Standard or URL-safe base64. Lines of 64 or more characters may wrap onto the next line, as in MIME and PEM.
_BASE64 = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{64})\r?\n[\w+/-]+)*+={0,2}", re.ASCII)
_TO_STANDARD_ALPHABET = bytes.maketrans(b"-_", b"+/")
_WINDOW_BYTES = 128 << 20
# Magic bytes and decompressor for each compression format.
_COMPRESSED = re.compile(
    r"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00|\x28\xb5\x2f\xfd|PK\x03\x04"
)
_FORMATS = {
    "\x1f": ("gzip", lambda: zlib.decompressobj(16 + zlib.MAX_WBITS)),
    "\x78": ("zlib", zlib.decompressobj),
    "B": ("bzip2", bz2.BZ2Decompressor),
    "\xfd": ("xz", lambda: lzma.LZMADecompressor(memlimit=_WINDOW_BYTES)),
    "\x28": ("zstd", lambda: _ZstdFrameDecompressor()),
    "P": ("zip", lambda: _ZipMemberDecompressor()),
}
# Zip local file header, with the lengths of the file name and extra field that follow it.
_ZIP_HEADER = "<26xHH"
_INPUT_CHUNK_BYTES = 256
_PRINTABLE_RUN = re.compile(r"[\x20-\x7e]{12}")


class Layer(NamedTuple):
    """Decoded content, with bytes as Latin-1 characters. Character i maps to `starts[i]:ends[i]` in the document."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...]

    @classmethod
    def of_document(cls, text: str) -> "Layer":
        offsets = np.arange(len(text) + 1, dtype=np.int32)
        return cls(text, offsets[:-1], offsets[1:], ())

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])


class _DecompressorAdapter:
    """Adapts a stream to the standard library's decompressor interface."""

    def __init__(self, stream):
        self._stream = stream

    @property
    def eof(self) -> bool:
        return self._stream.eof

    @property
    def unused_data(self) -> bytes:
        return self._stream.unused_data


class _ZstdFrameDecompressor(_DecompressorAdapter):
    """Decompresses one zstd frame. The library has no output limit, but an input chunk yields at most about 8 MB."""

    def __init__(self):
        super().__init__(
            zstandard.ZstdDecompressor(max_window_size=_WINDOW_BYTES).decompressobj()
        )

    def decompress(self, chunk: bytes, max_length: int) -> bytes:
        return self._stream.decompress(chunk)[:max_length]


class _ZipMemberDecompressor(_DecompressorAdapter):
    """Decompresses one deflated zip member. Stored members are uncompressed, so they need no decoding."""

    def __init__(self):
        super().__init__(zlib.decompressobj(-zlib.MAX_WBITS))
        self._header_left = None

    def decompress(self, chunk: bytes, max_length: int) -> bytes:
        if self._header_left is None:
            self._header_left = struct.calcsize(_ZIP_HEADER) + sum(
                struct.unpack_from(_ZIP_HEADER, chunk)
            )
        payload = chunk[self._header_left :]
        self._header_left -= len(chunk) - len(payload)
        return self._stream.decompress(payload, max_length)


def decode_inner_layers(layer: Layer, max_chars: int) -> Iterator[Layer]:
    """Yield every layer produced by one more decoding step. Decompressed output is truncated just past `max_chars`."""
    if _ESCAPE_START.search(layer.text):
        yield from _decode_escapes(layer)
    yield from _decode_base64(layer)
    if layer.encodings:
        yield from _decompress_streams(layer, max_chars)


def _decode_escapes(layer: Layer) -> Iterator[Layer]:
    """Yield each line that contains escapes, with one level of escaping decoded."""
    for line in re.finditer(r"[^\n]+", layer.text):
        if not _ESCAPE.search(line[0]):
            continue
        keep_mask = np.ones(len(line[0]), bool)
        starts = layer.starts[line.start() : line.end()]
        ends = layer.ends[line.start() : line.end()].copy()
        kinds = set()
        for escape in _ESCAPE.finditer(line[0]):
            keep_mask[escape.start() + len(_unescape_char(escape)) : escape.end()] = (
                False
            )
            ends[escape.start()] = ends[escape.end() - 1]
            kinds.add("url" if escape.lastgroup == "url" else "unicode")
        if keep_mask.any():
            encodings = (*layer.encodings, "+".join(sorted(kinds)))
            yield Layer(
                _ESCAPE.sub(_unescape_char, line[0]),
                starts[keep_mask],
                ends[keep_mask],
                encodings,
            )


def _unescape_char(escape: re.Match) -> str:
    """Return the character an escape decodes to, or an empty string for a zero-width character."""
    kind = escape.lastgroup
    if kind in ("wide", "wide_bytes"):
        fullwidth_char = (
            escape[0] if kind == "wide" else escape[0].encode("latin-1").decode()
        )
        return unicodedata.normalize("NFKC", fullwidth_char)[0]
    return chr(int(escape[kind], 10 if kind == "decimal" else 16)) if kind else ""


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode base64 runs containing text or compressed data. Try all four alignments, as a run may include a prefix."""
    for match in _BASE64.finditer(layer.text):
        raw = match[0].encode()
        symbols = raw.translate(_TO_STANDARD_ALPHABET, b"\r\n=")
        for alignment in range(4):
            aligned = symbols[
                alignment : len(symbols) - ((len(symbols) - alignment) % 4 == 1)
            ]
            text = binascii.a2b_base64(aligned + b"==").decode("latin-1")
            if (
                _PRINTABLE_RUN.search(text)
                or _COMPRESSED.search(text)
                or _ESCAPE.search(text)
            ):
                offsets = match.start() + np.flatnonzero(
                    ~np.isin(np.frombuffer(raw, np.uint8), list(b"\r\n="))
                )
                symbol_indices = alignment + np.arange(len(text)) * 4 // 3
                starts = layer.starts[offsets[symbol_indices]]
                ends = layer.ends[offsets[symbol_indices + 1]]
                ends[-1] = layer.ends[match.end() - 1]
                yield Layer(text, starts, ends, (*layer.encodings, "base64"))


def _decompress_streams(layer: Layer, max_chars: int) -> Iterator[Layer]:
    """Decompress each stream up to its first error. Every output character maps to the span of the whole stream."""
    for header in _COMPRESSED.finditer(layer.text):
        codec, make_decompressor = _FORMATS[header[0][0]]
        decompressor, content, end = make_decompressor(), bytearray(), header.start()
        while (
            end < len(layer.text) and not decompressor.eof and len(content) <= max_chars
        ):
            chunk = layer.text[end : end + _INPUT_CHUNK_BYTES].encode(
                "latin-1", "replace"
            )
            try:
                content += decompressor.decompress(chunk, max_chars + 1 - len(content))
            except (
                zlib.error,
                lzma.LZMAError,
                zstandard.ZstdError,
                struct.error,
                OSError,
            ):
                break
            end += len(chunk) - len(decompressor.unused_data)
        if content:
            starts, ends = (
                np.broadcast_to(np.int32(pos), len(content))
                for pos in layer.origin(header.start(), end)
            )
            yield Layer(
                content.decode("latin-1"), starts, ends, (*layer.encodings, codec)
            )
