"""Word tokenization helpers, as column expressions and as byte offsets into Arrow batches."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagemirror.llm.arrays import mix_hash64, lengths_to_offsets, concat_ranges

# Space, tab, line feed, vertical tab, form feed and carriage return, for a regex character class.
SPACES = r"\x20\x09-\x0D"

# Lookup tables for word bytes: either all non-whitespace, or digits, letters and non-ASCII.
NON_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split `text` into whitespace-delimited words without normalizing them."""
    return F.regexp_extract_all(text, F.lit(f"[^{SPACES}]+"), 0)


def word_count(text: Column) -> Column:
    return F.size(split_on_whitespace(text))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array; the inverse of `flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract each [start, end) byte range from `data`. Ranges may overlap."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


class Words:
    """A tokenized batch: word `starts` and `ends` in `data`, and each text's word `offsets`."""

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray = NON_SPACE):
        self.data, text_offsets = flatten_to_bytes(texts)
        self._inside = is_word_byte.take(self.data)
        is_continuation = np.zeros(len(self.data) + 1, bool)
        is_continuation[1:-1] = self._inside[1:] & self._inside[:-1]
        is_continuation[text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~is_continuation[:-1])
        self.ends = np.flatnonzero(self._inside & ~is_continuation[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def to_arrow(self) -> pa.Array:
        return binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def phrases(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Join the words in each inclusive index range [`first`, `last`] with single spaces."""
        lengths = self.ends - self.starts
        delimited_bytes = np.insert(
            self.data[self._inside], np.cumsum(lengths), ord(" ")
        )
        offsets = lengths_to_offsets(lengths + 1)
        return extract_byte_ranges(
            delimited_bytes, offsets[first], offsets[last + 1] - 1
        )

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word or its first `stem_bytes` bytes, in 8-byte blocks."""
        lengths = (self.ends - self.starts).clip(1, stem_bytes)
        n_blocks = (lengths + 7) // 8
        block_offsets = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
        remaining = np.repeat(lengths, n_blocks) - block_offsets
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        blocks = uint64_view[np.repeat(self.starts, n_blocks) + block_offsets]
        blocks <<= (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        return np.add.reduceat(
            mix_hash64(blocks ^ mix_hash64(remaining)),
            lengths_to_offsets(n_blocks)[:-1],
        )
