"""Find duplicate anchor hashes in a corpus: a hash join with too many probes to shuffle as rows.

Each task packs its hashes into large per-bucket arrays, costing a few bytes per hash. The task for
a bucket holds that partition of the index in memory and streams the probes against it.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagemirror.llm.arrays import is_run_start, list_array, mix_hash64
from pagemirror.llm.frames import group_sorted_batches, text_slices

_PACKED_SCHEMA = (
    "route bigint, role int, bucket bigint, tails array<int>, doc_ids array<bigint>"
)

# Roles of packed rows, in the order a bucket's task must process them.
_INDEX, _PROBES, _SETTLED = range(3)


class Anchors(NamedTuple):
    """Anchors for a batch of texts. Those marked `indexed` can be matched by any other anchor."""

    rows: np.ndarray
    hashes: np.ndarray
    indexed: np.ndarray


def compute_anchor_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build a join key for each hash by replacing its high 32 bits with its bucket id."""
    buckets = (hashes >> np.uint64(32)) % np.uint64(n_buckets)
    return (buckets << np.uint64(32) | hashes & np.uint64(2**32 - 1)).view(np.int64)


def is_in_keys(keys: np.ndarray, lookup_keys: np.ndarray | pa.Array) -> np.ndarray:
    return pc.is_in(keys, pa.array(lookup_keys)).to_numpy(zero_copy_only=False)


def find_anchor_hits(
    texts: DataFrame, anchors_of: Callable[[pa.Array], Anchors], n_buckets: int
) -> DataFrame:
    """Return the `doc_id` and `key` of every anchor whose key is indexed and occurs more than once.

    A key duplicated within a batch is also added to the index and counts as a hit without a probe.
    This limits skew: a passage shared by millions of documents is sent to its bucket once per batch.
    """
    return (
        texts.select("doc_id", "text")
        .mapInArrow(partial(_send, anchors_of, n_buckets), _PACKED_SCHEMA)
        .repartition("route")
        .sortWithinPartitions("route", "role")
        .mapInArrow(_probe_index, "doc_id bigint, key bigint")
    )


def _send(
    anchors_of: Callable[[pa.Array], Anchors],
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, keys, indexed = _extract_anchors(anchors_of, n_buckets, batch)
        sorted_keys = np.sort(keys)
        duplicate_keys = np.unique(sorted_keys[~is_run_start(sorted_keys)])
        is_duplicate = is_in_keys(keys, duplicate_keys)
        local_hits = pa.table(
            {"key": keys[is_duplicate], "doc_id": doc_ids[is_duplicate]}
        )
        local_hits = local_hits.group_by(
            ["key", "doc_id"], use_threads=False
        ).aggregate([])
        index_entries = local_hits.group_by("key", use_threads=False).aggregate(
            [("doc_id", "min")]
        )
        salt = int(mix_hash64(batch["doc_id"].to_numpy())[0]) % n_buckets
        for role, mask in ((_INDEX, indexed), (_PROBES, ~indexed)):
            yield _pack_by_bucket(
                role, keys[mask & ~is_duplicate], doc_ids[mask & ~is_duplicate]
            )
        yield _pack_by_bucket(
            _INDEX, *(column.to_numpy() for column in index_entries.columns)
        )
        yield _pack_by_bucket(
            _SETTLED, *(column.to_numpy() for column in local_hits.columns), salt
        )


def _extract_anchors(
    anchors_of: Callable[[pa.Array], Anchors], n_buckets: int, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Return anchor doc ids, keys and index flags, computed in chunks that fit the CPU cache."""
    results = []
    for chunk in text_slices(batch["text"], 2**17):
        rows, hashes, indexed = anchors_of(batch["text"][chunk])
        doc_ids = batch["doc_id"][chunk].to_numpy()[rows]
        results.append((doc_ids, compute_anchor_keys(hashes, n_buckets), indexed))
    return map(np.concatenate, zip(*results))


def _pack_by_bucket(
    role: int, keys: np.ndarray, doc_ids: np.ndarray, salt: int = 0
) -> pa.RecordBatch:
    """Pack anchors into one row per bucket. Ids stay in document order for better compression."""
    buckets = keys >> 32
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(is_run_start(buckets[order]))
    offsets = np.append(starts, len(keys))
    buckets = buckets[order[starts]]
    return pa.record_batch(
        {
            "route": buckets + salt,
            "role": np.full(len(buckets), role, np.int32),
            "bucket": buckets,
            "tails": list_array(offsets, keys[order].astype(np.int32)),
            "doc_ids": list_array(offsets, doc_ids[order]),
        }
    )


def _unpack_buckets(rows: pa.RecordBatch) -> pa.RecordBatch:
    buckets = np.repeat(
        rows["bucket"].to_numpy() << 32, rows["tails"].value_lengths().to_numpy()
    )
    keys = buckets | rows["tails"].flatten().to_numpy().view(np.uint32)
    return pa.record_batch({"doc_id": rows["doc_ids"].flatten(), "key": keys})


def _probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, route_batches in group_sorted_batches(batches, "route"):
        index = None
        index_keys = pa.array([], pa.int64())
        is_hit = np.zeros(0, bool)
        for role, role_batches in group_sorted_batches(route_batches, "role"):
            role_batches = map(_unpack_buckets, role_batches)
            if role == _INDEX:
                index = pa.concat_batches(role_batches)
                encoded = index["key"].dictionary_encode()
                index_keys = encoded.dictionary
                key_codes = encoded.indices.to_numpy()
                is_hit = np.bincount(key_codes) > 1
            elif role == _PROBES:
                for probes in role_batches:
                    matched_codes = pc.index_in(probes["key"], index_keys)
                    is_hit[matched_codes.drop_null().to_numpy()] = True
                    yield probes.filter(matched_codes.is_valid())
            else:
                yield from role_batches
        if index is not None:
            yield index.filter(is_hit[key_codes])
