"""Byte-pair encoding (BPE) using an inverted index of symbol pairs, and decoding.

Rather than merging one word at a time, each task flattens the distinct words in a large slice of
its partition and indexes every adjacent symbol pair by merge rank. Merges are then applied in
ascending rank order, vectorized over all matching positions. Only the position lists of pairs
adjacent to a merge need updating.
"""

import heapq
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.llm.arrays import (
    is_run_start,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from pagemirror.llm.frames import make_text_udf, with_struct_fields
from pagemirror.llm.text import binary_array, flatten_to_bytes, text_or_empty
from pagemirror.llm.vocabulary import Vocabulary

# Larger slices deduplicate more words and process more positions per merge.
INDEXED_BYTES = 2**23

_DELETED = _NO_NEIGHBOUR = -1


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text into a `token_ids` column. Null or empty texts yield an empty array.

    Special tokens are recognized in the input but never inserted. With `round_trip`, the same task
    also adds the `decoded` column, which avoids sending the ids to a second Python worker.
    """
    schema = "token_ids array<int>" + ", decoded string" * round_trip
    encode_udf = make_text_udf(
        partial(_encode, vocabulary, round_trip), schema, INDEXED_BYTES
    )
    return with_struct_fields(docs, encode_udf(F.make_valid_utf8(text_or_empty())))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, including special tokens, into a `decoded` text column.

    Null and unknown ids are skipped, and a null array is treated as empty.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return _decode(vocabulary, token_ids)

    valid_ids = F.filter(
        "token_ids", lambda token: token.between(0, len(vocabulary.spellings) - 1)
    )
    token_ids = F.coalesce(valid_ids, F.array())
    return df.withColumn("decoded", F.arrow_udf(decode_batch, "string")(token_ids))


class PairIndex:
    """Index from merge rank to pair start positions, over words stored as linked symbol lists."""

    def __init__(self, merges: np.ndarray, symbols: np.ndarray, offsets: np.ndarray):
        self._merges = merges
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self._ranks = np.argsort(pairs)
        self._pairs = np.append(pairs[self._ranks], np.iinfo(np.int64).max)
        # A trailing sentinel serves as the missing neighbour at both ends of each word.
        self._symbols = np.append(symbols, _DELETED)
        self._after = np.arange(1, len(symbols) + 2, dtype=np.int32)
        self._before = self._after - 2
        self._after[offsets[1:] - 1] = self._before[offsets[:-1]] = _NO_NEIGHBOUR
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._add(np.arange(len(symbols), dtype=np.int32))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges in rank order and return the final tokens and their start positions."""
        while self._active:
            rank = heapq.heappop(self._active)
            self._merge(
                np.concatenate(self._positions.pop(rank)), *self._merges[rank].tolist()
            )
        remaining = np.flatnonzero(self._symbols != _DELETED)
        return self._symbols[remaining].astype(np.int32), remaining

    def _merge(self, positions: np.ndarray, left: int, right: int, merged: int) -> None:
        symbols = self._symbols
        next_pos = self._after
        prev_pos = self._before
        # Lazily drop entries invalidated by earlier merges.
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merged, _DELETED
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        predecessors = prev_pos[positions]
        needs_reindex = (predecessors != _NO_NEIGHBOUR) & (
            symbols[predecessors] != merged
        )
        self._add(np.concatenate([positions, predecessors[needs_reindex]]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        starts_run = np.append(True, self._after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * starts_run)) % 2 == 0
        ]

    def _add(self, positions: np.ndarray) -> None:
        pairs = self._symbols[positions] << 32 | self._symbols[self._after[positions]]
        pair_indices = self._pairs.searchsorted(pairs)
        has_rank = self._pairs[pair_indices] == pairs
        ranks = self._ranks[pair_indices[has_rank]]
        order = ranks.argsort()
        positions = positions[has_rank][order]
        ranks = ranks[order]
        starts = np.flatnonzero(is_run_start(ranks))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])


def _encode(
    vocabulary: Vocabulary, round_trip: bool, texts: pa.Array
) -> pa.StructArray:
    chunks, text_offsets = _split_before_spaces(texts)
    chunks = chunks.dictionary_encode()
    symbols, word_offsets, chunk_offsets = vocabulary.symbols(
        chunks.dictionary.to_pylist()
    )
    tokens, positions = PairIndex(vocabulary.merges, symbols, word_offsets).merge_all()

    token_offsets = np.searchsorted(positions, chunk_offsets)
    chunk_indices = chunks.indices.to_numpy()
    lengths = np.diff(token_offsets)[chunk_indices]
    ordered_tokens = tokens[concat_ranges(token_offsets[chunk_indices], lengths)]
    results = {
        "token_ids": list_array(
            lengths_to_offsets(lengths)[text_offsets], ordered_tokens
        )
    }
    if round_trip:
        results["decoded"] = _decode(vocabulary, results["token_ids"])
    return pa.record_batch(results).to_struct_array()


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe token boundaries and return the chunks and per-text chunk offsets.

    No token spans two chunks, so each distinct chunk only needs to be encoded once. Texts are split
    before a space that follows visible ASCII or a character from U+00C0 to U+07FF. These ranges
    exclude whitespace, which could belong to the same token as the space.
    """
    data, byte_offsets = flatten_to_bytes(texts)
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces] = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    is_split[byte_offsets] = True
    splits = np.flatnonzero(is_split)
    return binary_array(data, splits).cast(pa.large_string()), np.searchsorted(
        splits, byte_offsets
    )


def _decode(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.Array:
    offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
    token_bytes = list_array(offsets, vocabulary.spellings.take(token_ids.flatten()))
    joined = pc.binary_join(token_bytes, vocabulary.separator)
    return pa.array(
        (text.as_py().decode(errors="replace") for text in joined), pa.string()
    )
