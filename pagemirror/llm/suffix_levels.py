"""Byte-level deduplication using a logarithmic number of suffix arrays.

The suffix array of a large corpus doesn't fit on one machine, so suffixes are sharded by the
minimizer of their first window, which sends identical windows to the same shard. Each shard
processes its text in batches, in corpus order. A batch's suffix array is scanned against those of
earlier batches for long matches and then added to the index. Arrays of equal rank are merged, like
carries in a binary counter, so only O(log n) arrays are ever scanned.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.llm.anchors import Anchors
from pagemirror.llm.arrays import (
    is_run_start,
    concat_ranges,
    rolling_hashes,
    sliding_argmin,
)
from pagemirror.llm.repeats import Fragments, find_gaps, find_window_runs, with_repeats
from pagemirror.llm.text import (
    extract_byte_ranges,
    flatten_to_bytes,
    let,
    text_or_empty,
)

WINDOW_BYTES = 100

_BATCHES_PER_SHARD = 8

# Periodic text can keep the same minimizer indefinitely, so fragment length must be capped.
_MAX_FRAGMENT_WINDOWS = 256


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove every span of `window` UTF-8 bytes that also starts earlier in the corpus.

    The corpus is ordered by document id, then byte offset, so the first occurrence is kept. Matches
    may overlap but never cross documents, and are all evaluated against the original input.

    Adds `repeats`, with the `start` and exclusive `end` of each maximal removed run; the remaining
    `kept_bytes`; and `kept_text`, in which partially removed characters become U+FFFD. Null text is
    treated as empty, and nothing is removed from rows with a null id. `shard_bytes` limits how much
    text a task indexes at once.
    """
    if window < 1:
        raise ValueError("a window has at least one byte")

    def concat_gaps(data: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            start = (gap.start + 1).cast("int")
            length = (gap.end - gap.start).cast("int")
            return F.substring(data, start, length).cast("string")

        return F.array_join(
            F.transform(find_gaps(F.col("repeats"), F.length(data)), extract_gap), ""
        )

    deduplicated_text = let(text_or_empty().cast("binary"), concat_gaps)
    return (
        with_repeats(docs, SuffixMatcher(window, shard_bytes))
        .withColumn("kept_bytes", deduplicated_text.cast("binary"))
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
    )


class SuffixLevels:
    """Suffix arrays over parts of `data`, sorted by their `depth`-byte prefixes.

    Level `i` holds `2**i` batches. A suffix whose prefix is already indexed is skipped, because it
    can't match anything that the earlier occurrence doesn't.
    """

    def __init__(self, data: np.ndarray, depth: int):
        self._heads = np.ndarray(len(data) - depth + 1, f"S{depth}", data, strides=1)
        self.levels: dict[int, np.ndarray] = {}

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Index the next batch of ascending positions and return those with an unseen prefix."""
        if not len(suffixes):
            return suffixes
        new_suffixes = self._sorted_distinct(suffixes)
        for level in self.levels.values():
            merged = self._sorted_distinct(np.concatenate([level, new_suffixes]))
            new_suffixes = merged[merged >= suffixes[0]]
        carry, rank = new_suffixes, 0
        while rank in self.levels:
            carry = self._sorted_distinct(
                np.concatenate([self.levels.pop(rank), carry])
            )
            rank += 1
        self.levels[rank] = carry
        return new_suffixes

    def _sorted_distinct(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort and deduplicate suffixes by prefix, keeping the first occurrence.

        NumPy's stable sort is a timsort, so it merges two concatenated suffix arrays in one pass.
        """
        prefixes = self._heads[suffixes]
        order = np.argsort(prefixes, kind="stable")
        return suffixes[order[is_run_start(prefixes[order])]]


@dataclass(frozen=True)
class SuffixMatcher:
    window: int
    shard_bytes: int

    @property
    def gram(self) -> int:
        """Minimizer length: long enough to rarely recur by chance, yet shared by many windows."""
        return max(self.window * 2 // 5, 1)

    @property
    def text_bytes_per_index_entry(self) -> int:
        return (self.window - self.gram) // 2 + 1

    def anchors(self, texts: pa.Array) -> Anchors:
        """Return an anchor for each position that is the minimizer of at least one window."""
        data, offsets = flatten_to_bytes(texts)
        hashes, min_positions = self._minimizers(data)
        rows, run_starts, _ = find_window_runs(offsets, self.window, min_positions)
        return Anchors(
            rows, hashes[min_positions[run_starts]], np.ones(len(rows), bool)
        )

    def fragments(
        self, texts: pa.Array, is_hit: Callable[[np.ndarray], np.ndarray]
    ) -> Fragments:
        data, offsets = flatten_to_bytes(texts)
        hashes, min_positions = self._minimizers(data)
        minimizers = hashes[min_positions]
        runs = np.stack(find_window_runs(offsets, self.window, minimizers))
        rows, run_starts, n_windows = _split_long_runs(
            runs[:, is_hit(minimizers[runs[1]])]
        )
        contents = extract_byte_ranges(
            data, run_starts, run_starts + n_windows + self.window - 1
        )
        starts_in_text = run_starts - offsets[rows]
        anchor_offsets = min_positions[run_starts] - run_starts
        return Fragments(
            rows,
            starts_in_text,
            n_windows,
            minimizers[run_starts],
            anchor_offsets,
            contents,
        )

    def single_window(self, content: Column, window_index: Column) -> Column:
        return F.substring(content, window_index + 1, F.lit(self.window))

    def unrepeated(self, fragments: pa.Table) -> np.ndarray:
        data, offsets = flatten_to_bytes(fragments["content"].combine_chunks())
        suffixes = concat_ranges(offsets[:-1], fragments["n_windows"].to_numpy())
        index = SuffixLevels(data, self.window)
        is_first = np.zeros(len(data), bool)
        for batch in np.array_split(suffixes, _BATCHES_PER_SHARD):
            is_first[index.add(batch)] = True
        return is_first[suffixes]

    def _minimizers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = rolling_hashes(data, self.gram)
        return hashes, sliding_argmin(hashes, self.window - self.gram + 1)


def _split_long_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_chunks = -(-runs[2] // _MAX_FRAGMENT_WINDOWS)
    rows, run_starts, lengths = np.repeat(runs, n_chunks, axis=1)
    chunk_offsets = _MAX_FRAGMENT_WINDOWS * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return (
        rows,
        run_starts + chunk_offsets,
        np.minimum(lengths - chunk_offsets, _MAX_FRAGMENT_WINDOWS),
    )
