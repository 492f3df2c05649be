"""Word-level substring deduplication using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half a window, which form the index. Every window
contains a full block, so if the window recurs at any alignment, a rolling probe of block length
matches that block. Hits are then extended word by word in both directions (seed and extend).
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.llm.anchors import Anchors
from pagemirror.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    rolling_hashes,
    sliding_argmin,
    windows_per_row,
)
from pagemirror.llm.repeats import Fragments, find_gaps, find_window_runs, with_repeats
from pagemirror.llm.text import SPACES, Words, let

WINDOW_WORDS = 35


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = 2**23
) -> DataFrame:
    """Remove from `text` every word covered by a duplicated sequence of `window` words.

    All occurrences are removed, even within one document, and are detected on the original input.
    The added `repeats` column holds each removed span's `start` and exclusive `end` as zero-based
    input word offsets. Matching is exact but ignores whitespace. Remaining words keep their spacing.

    Texts without repeats (including nulls) and rows with a null id are unchanged. A fully
    duplicated text becomes empty. `shard_bytes` limits how much text a task compares at once.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    repeats = F.col("repeats")

    def rebuild_text(words: Column) -> Column:
        keep_ranges = F.transform(
            find_gaps(repeats, F.size(words)), lambda x: F.sequence(x.start, x.end - 1)
        )
        return F.array_join(
            F.transform(F.flatten(keep_ranges), lambda i: words[i.cast("int")]), ""
        )

    tokens = F.regexp_extract_all(
        "text", F.lit(f"[{SPACES}]*[^{SPACES}]+[{SPACES}]*"), 0
    )
    text = F.when(F.size(repeats) > 0, let(tokens, rebuild_text)).otherwise(
        F.col("text")
    )
    return with_repeats(docs, BlockMatcher(window, shard_bytes)).withColumn(
        "text", text
    )


@dataclass(frozen=True)
class BlockMatcher:
    window: int
    shard_bytes: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """The number of words a hit must extend, left and right combined, to fill a window."""
        return self.window - self.block

    @property
    def text_bytes_per_index_entry(self) -> int:
        return 5 * self.block

    def anchors(self, texts: pa.Array) -> Anchors:
        """Return an anchor per rolling window of block length, indexing the block-aligned ones."""
        words = Words(texts)
        counts = windows_per_row(words.offsets, self.block)
        positions = concat_ranges(words.offsets[:-1], counts)
        rows = offsets_to_row_indices(lengths_to_offsets(counts))
        hashes = rolling_hashes(words.hashes(), self.block)[positions]
        return Anchors(
            rows, hashes, (positions - words.offsets[rows]) % self.block == 0
        )

    def fragments(
        self, texts: pa.Array, is_hit: Callable[[np.ndarray], np.ndarray]
    ) -> Fragments:
        """Extract hits with their surrounding words. Each window needs only its lowest-hash hit."""
        words = Words(texts)
        hashes = rolling_hashes(words.hashes(), self.block)
        hit_mask = is_hit(hashes)
        minimizers = sliding_argmin(
            np.where(hit_mask, hashes >> np.uint64(1), ~np.uint64(0)), self.reach + 1
        )
        runs = np.stack(find_window_runs(words.offsets, self.window, minimizers))
        rows, run_starts, n_windows = runs[:, hit_mask[minimizers[runs[1]]]]
        contents = words.phrases(run_starts, run_starts + n_windows + self.window - 2)
        hit_pos = minimizers[run_starts]
        starts = run_starts - words.offsets[rows]
        return Fragments(
            rows, starts, n_windows, hashes[hit_pos], hit_pos - run_starts, contents
        )

    def single_window(self, content: Column, window_idx: Column) -> Column:
        prefix = F.call_function(
            "substring_index", content, F.lit(" "), window_idx + self.window
        )
        return F.substring_index(prefix, " ", -self.window).cast("binary")

    def unrepeated(self, fragments: pa.Table) -> np.ndarray:
        """Return a mask of unique windows, extending all hits of a block at once, not pairwise.

        Hits start in one equivalence class, which is refined by each word to the left or right. A
        window is a duplicate if another hit shares its left and right classes at the window's ends.
        """
        words = Words(fragments["content"].combine_chunks())
        word_ids = _factorize(words.to_arrow())
        anchor_at, n_windows = (
            fragments[name].to_numpy() for name in ("anchor_at", "n_windows")
        )
        block_starts = words.offsets[:-1] + anchor_at

        def refine(classes: np.ndarray, offset: int) -> np.ndarray:
            return _factorize(
                classes << 32 | word_ids.take(block_starts + offset, mode="clip")
            )

        initial_classes = np.zeros(len(fragments), np.int64)
        left_classes = accumulate(
            range(-1, -self.reach - 1, -1), refine, initial=initial_classes
        )
        right_classes = list(
            accumulate(range(self.window), refine, initial=initial_classes)
        )

        offsets = lengths_to_offsets(n_windows)
        has_copies = fragments["copied"].to_numpy()
        is_unique = np.zeros(offsets[-1], bool)
        for n_left, left in enumerate(left_classes):
            window_idx = anchor_at - n_left
            rows = np.flatnonzero((window_idx >= 0) & (window_idx < n_windows))
            classes = _factorize(
                left[rows] << 32 | right_classes[self.window - n_left][rows]
            )
            is_singleton = np.bincount(classes)[classes] == 1
            is_unique[offsets[rows] + window_idx[rows]] = (
                is_singleton & ~has_copies[rows]
            )
        return is_unique


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one code per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
