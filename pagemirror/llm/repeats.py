"""Shared Spark plan for both substring deduplication operators, parameterized by a `Matcher`.

A window is a fixed number of consecutive units (words or bytes) in one text.

1. Join the matcher's anchors across the corpus. A window without a hit cannot be a duplicate.
2. Select one hit for each remaining window based on its content, so that all copies select the
   same one. Extract adjacent windows with the same selected hit as a single fragment.
3. Deduplicate the fragments and shard them by anchor. Within each shard, the matcher compares
   their actual content and identifies the windows that are not duplicates.
4. Merge all other windows with a hit, which are the duplicates, into maximal spans.

Hashes are only used to generate candidates, so the result is exact.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.llm.anchors import (
    Anchors,
    find_anchor_hits,
    compute_anchor_keys,
    is_in_keys,
)
from pagemirror.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    concat_ranges,
    windows_per_row,
)
from pagemirror.llm.frames import (
    DOCUMENT_KEY,
    select_docs_with_id,
    shard_count,
    bind_shard_function,
    materialize,
    text_slices,
    deduplicate_hot_keys,
    with_document_results,
)
from pagemirror.operators.skew import broadcast_or_salted_join
from pagemirror.runtime.frames import estimate_hash_table_bytes

_INDEX_ENTRIES_PER_BUCKET = 2**21

_RUN_SCHEMA = "doc_id bigint, version int, start bigint, n_windows bigint"
_FRAGMENT_SCHEMA = (
    f"{_RUN_SCHEMA}, anchor bigint, anchor_at bigint, content binary, stretch bigint"
)


class Fragments(NamedTuple):
    """Runs of `n_windows` windows from `starts`, with anchors at relative offset `anchor_at`."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    anchor_at: np.ndarray
    contents: pa.Array


class Matcher(Protocol):
    window: int
    shard_bytes: int

    @property
    def text_bytes_per_index_entry(self) -> int:
        """A low estimate of text bytes per index entry, used to choose the bucket count."""

    def anchors(self, texts: pa.Array) -> Anchors:
        """Return anchors such that any two equal windows share one, indexed in one of the two."""

    def fragments(
        self, texts: pa.Array, is_hit: Callable[[np.ndarray], np.ndarray]
    ) -> Fragments:
        """Return the candidate duplicate windows as fragments, in text order."""

    def single_window(self, content: Column, index: Column) -> Column:
        """Return the content of the fragment's window at the zero-based `index`."""

    def unrepeated(self, fragments: pa.Table) -> np.ndarray:
        """Return a mask of the windows to keep, given a shard's fragments in corpus order."""


def with_repeats(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Add `repeats`: the `start` and exclusive `end` of each maximal run of repeated units."""
    texts = deduplicate_hot_keys(select_docs_with_id(docs), "doc_id")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bytes = _INDEX_ENTRIES_PER_BUCKET * matcher.text_bytes_per_index_entry
    n_buckets = shard_count(docs.sparkSession, n_bytes, bucket_bytes)

    hits = materialize(find_anchor_hits(texts, matcher.anchors, n_buckets))
    keys = (
        hits.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("key").alias("keys"))
    )
    extract = partial(_extract_fragments, matcher, n_buckets)
    fragments = materialize(
        texts.join(keys, "doc_id").mapInArrow(extract, _FRAGMENT_SCHEMA)
    )

    verify = bind_shard_function(_find_unrepeated_runs, matcher)
    unrepeated = (
        _assign_shards(fragments, matcher)
        .groupBy("shard")
        .applyInArrow(verify, _RUN_SCHEMA)
    )
    candidates = fragments.where("stretch > 0").select(
        *DOCUMENT_KEY, "start", "stretch"
    )
    spans = materialize(
        _build_repeat_spans(
            candidates.toDF(*unrepeated.columns), unrepeated, matcher.window
        )
    )
    n_span_bytes = estimate_hash_table_bytes(
        spans.select(*DOCUMENT_KEY, F.inline("repeats"))
    )
    docs_with_spans = with_document_results(docs, spans, n_span_bytes)
    return docs_with_spans.withColumn("repeats", F.coalesce("repeats", F.array()))


def find_window_runs(
    offsets: np.ndarray, window_size: int, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, flat offset and length of each run of a row's windows with equal `values`."""
    counts = windows_per_row(offsets, window_size)
    positions = concat_ranges(offsets[:-1], counts)
    run_start_mask = is_run_start(values[positions])
    run_start_mask[lengths_to_offsets(counts)[:-1][counts > 0]] = True
    run_starts = np.flatnonzero(run_start_mask)
    flat_starts = positions[run_starts]
    rows = np.searchsorted(offsets, flat_starts, "right") - 1
    return rows, flat_starts, np.diff(run_starts, append=len(positions))


def total_span_length(repeats: Column) -> Column:
    """Return the total length of the spans, in units."""
    return F.aggregate(
        repeats, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def find_gaps(repeats: Column, length: Column) -> Column:
    """Return the non-empty spans of [0, `length`) that are not covered by `repeats`."""
    starts = F.array_prepend(repeats["end"], F.lit(0).cast("long"))
    ends = F.array_append(repeats["start"], length.cast("long"))
    return F.filter(
        F.zip_with(starts, ends, _make_span), lambda gap: gap["start"] < gap["end"]
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _assign_shards(fragments: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the distinct fragments with their `shard`, first occurrence and `copied` flag.

    The boundary of a very common passage produces a hot anchor with more distinct fragments than
    fit in a shard. These are exploded into single windows, which only need to be colocated with
    identical windows and therefore distribute evenly.
    """
    location = F.struct(*DOCUMENT_KEY, "start")
    distinct = materialize(
        _deduplicate_fragments(
            fragments.withColumns({"first": location, "last": location})
        )
    )
    size = F.octet_length("content")
    hot_keys = materialize(
        distinct.groupBy("anchor")
        .agg(
            F.sum(size).alias("size"),
            F.sum(size * F.col("n_windows")).alias("size_apart"),
        )
        .where(F.col("size") > matcher.shard_bytes)
    )
    n_bytes = (
        distinct.select(size)
        .union(hot_keys.select("size_apart"))
        .groupBy()
        .sum()
        .first()[0]
    )
    n_shards = shard_count(fragments.sparkSession, n_bytes or 0, matcher.shard_bytes)

    joined = broadcast_or_salted_join(
        distinct,
        hot_keys,
        estimate_hash_table_bytes(hot_keys),
        ["anchor"],
        ["first"],
        "left",
    )
    is_hot_key = F.col("size").isNotNull()
    windows = _deduplicate_fragments(
        _explode_windows(joined.where(is_hot_key), matcher)
    )
    return windows.union(joined.where(~is_hot_key).select(windows.columns)).select(
        F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard"),
        "first.*",
        (F.col("first") != F.col("last")).alias("copied"),
        "anchor_at",
        "n_windows",
        "content",
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Deduplicate fragments, recording their `first` and `last` occurrence.

    Partial aggregation reduces duplicates within each task before the shuffle.
    """
    return fragments.groupBy("anchor", "anchor_at", "n_windows", "content").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _explode_windows(fragments: DataFrame, matcher: Matcher) -> DataFrame:
    idx = F.col("nr")
    content = matcher.single_window(F.col("content"), idx)
    indices = F.sequence(F.lit(0), F.col("n_windows").cast("int") - 1)
    locations = {
        c: F.col(c).withField("start", F.col(c)["start"] + idx)
        for c in ("first", "last")
    }
    return fragments.withColumn("nr", F.explode(indices)).withColumns(
        {
            "anchor": F.xxhash64(content),
            "anchor_at": F.col("anchor_at") - idx,
            "n_windows": F.lit(1).cast("long"),
            "content": content,
            **locations,
        }
    )


def _build_repeat_spans(
    candidates: DataFrame, unrepeated: DataFrame, window_size: int
) -> DataFrame:
    """Return each document's spans covered by candidate windows that are not in `unrepeated`."""

    def to_deltas(runs: DataFrame, name: str) -> DataFrame:
        start = F.col("start")
        end = F.col("start") + F.col("n_windows")
        events = F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1))
        return runs.select(*DOCUMENT_KEY, events.alias("at", name))

    # Non-zero net deltas mark the alternating starts and ends of runs of repeated windows. Use only
    # the sign of the candidate delta, because duplicate input rows contribute it more than once.
    boundaries = F.col("borders")
    delta = F.sign(F.sum("suspected")) - F.sum("unrepeated")
    doc_boundaries = (
        to_deltas(candidates, "suspected")
        .unionByName(to_deltas(unrepeated, "unrepeated"), allowMissingColumns=True)
        .fillna(0)
        .repartition("doc_id")
        .groupBy(*DOCUMENT_KEY, "at")
        .agg(delta.alias("step"))
        .where(F.col("step") != 0)
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("at")).alias("borders"))
    )

    def has_gap_after(index: Column) -> Column:
        distance = F.get(boundaries, index + 1) - F.get(boundaries, index)
        return F.coalesce(distance >= window_size, F.lit(True))

    starts = F.filter(boundaries, lambda _, i: (i % 2 == 0) & has_gap_after(i - 1))
    ends = F.filter(boundaries, lambda _, i: (i % 2 == 1) & has_gap_after(i))
    repeats = F.zip_with(
        starts, ends, lambda start, end: _make_span(start, end + window_size - 1)
    )
    return doc_boundaries.select(*DOCUMENT_KEY, repeats.alias("repeats"))


def _extract_fragments(
    matcher: Matcher, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            docs = batch[row_slice]
            is_hit = partial(_is_hit, docs["keys"].flatten(), n_buckets)
            fragments = matcher.fragments(docs["text"], is_hit)
            yield pa.record_batch(
                {
                    **{name: docs[name].take(fragments.rows) for name in DOCUMENT_KEY},
                    "start": fragments.starts,
                    "n_windows": fragments.n_windows,
                    "anchor": fragments.anchors.view(np.int64),
                    "anchor_at": fragments.anchor_at,
                    "content": fragments.contents,
                    "stretch": _count_contiguous_windows(fragments),
                }
            )


def _is_hit(keys: pa.Array, n_buckets: int, hashes: np.ndarray) -> np.ndarray:
    return is_in_keys(compute_anchor_keys(hashes, n_buckets), keys)


def _count_contiguous_windows(fragments: Fragments) -> np.ndarray:
    """Return each contiguous run's total window count at its first fragment, and 0 elsewhere."""
    offsets = lengths_to_offsets(fragments.n_windows)
    run_starts = np.flatnonzero(
        is_run_start(fragments.rows) | is_run_start(fragments.starts - offsets[:-1])
    )
    run_lengths = np.zeros(len(fragments.rows), np.int64)
    run_lengths[run_starts] = np.diff(offsets[run_starts], append=offsets[-1])
    return run_lengths


def _find_unrepeated_runs(matcher: Matcher, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "start")])
    keep_mask = matcher.unrepeated(shard)
    offsets = lengths_to_offsets(shard["n_windows"].to_numpy())
    runs = np.stack(find_window_runs(offsets, 1, keep_mask))
    rows, flat_starts, lengths = runs[:, keep_mask[runs[1]]]
    starts = shard["start"].to_numpy()[rows] + flat_starts - offsets[rows]
    doc_keys = {name: shard[name].take(rows) for name in DOCUMENT_KEY}
    return pa.table({**doc_keys, "start": starts, "n_windows": lengths})
