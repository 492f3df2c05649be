"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad click prediction: a view from the
trenches", 2013). Per-feature learning rates let rare words train as fast as common ones, and L1
regularization leaves nearly all weights at exactly zero. Only non-zero weights are stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemirror.llm.arrays import is_run_start, mix_hash64, offsets_to_row_indices
from pagemirror.llm.frames import (
    select_docs_with_id,
    bind_shard_function,
    materialize,
    make_text_udf,
    text_slices,
)
from pagemirror.llm.text import ALPHANUMERIC, Words, text_or_empty
from pagemirror.runtime.frames import broadcast_if_small, estimate_hash_table_bytes

TOXICITY_THRESHOLD = 0.5

# Word offsets, relative to the first word, for unigram, bigram and skip-gram features.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))

# Each word's stem is also a feature, so word forms unseen in training still get a weight.
STEM_BYTES = 6

_SLOT_BITS = 40
_BIAS_SLOT = 0


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters, named as in the paper, and training sample limits.

    Each class contributes at most `max_texts` distinct, untruncated texts and `max_bytes` in total.
    A feature gets a weight only if it occurs in at least `min_texts` sampled texts.
    """

    alpha: float = 6.0
    beta: float = 0.01
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 16
    min_texts: int = 2
    max_texts: int = 4000
    max_bytes: int = 12 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: non-zero `weights` and their feature hash `slots`, sorted by slot."""

    slots: np.ndarray
    weights: np.ndarray


class _Features(NamedTuple):
    """A sparse matrix in COO format with one row per text, sorted by row."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Train on the texts whose `doc_id` has a `toxic` label of 0 or 1, ignoring the rest.

    Spark samples all labelled rows by text hash. Texts are deduplicated, keeping the maximum label.
    The updates are sequential, so they run in a single task, which also makes the model independent
    of input partitioning. If there are too few labels to give any feature a weight, the model
    scores every text as non-toxic.
    """
    max_label = F.max("toxic").cast("int").alias("toxic")
    labels = materialize(
        labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(max_label)
    )
    texts = select_docs_with_id(docs).withColumn("draw", F.xxhash64("text"))
    text_metadata = materialize(
        texts.select("doc_id", "draw", F.octet_length("text").alias("n_bytes"))
    )
    labelled_docs = (
        text_metadata.join(
            broadcast_if_small(labels, estimate_hash_table_bytes(labels)), "doc_id"
        )
        .groupBy("draw", "n_bytes")
        .agg(F.min("doc_id").alias("doc_id"), max_label)
    )
    sample = materialize(_draw_sample(labelled_docs, settings))
    examples = texts.join(F.broadcast(sample), ["doc_id", "draw"])
    weight_table = (
        examples.select("draw", "toxic", F.make_valid_utf8("text").alias("text"))
        .distinct()
        .groupBy()
        .applyInArrow(bind_shard_function(_fit, settings), "slot bigint, weight double")
        .toArrow()
    )
    if not len(weight_table):
        return ToxicityModel(np.array([_BIAS_SLOT]), np.array([-np.inf]))
    return ToxicityModel(
        *(column.to_numpy() for column in weight_table.sort_by("slot").columns)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability of toxicity. Texts without words are scored on the bias only."""
    score_udf = make_text_udf(partial(_score, model), "double")
    return docs.withColumn("score", score_udf(F.make_valid_utf8(text_or_empty())))


def _draw_sample(labelled_docs: DataFrame, settings: FtrlSettings) -> DataFrame:
    """Sample the texts with the lowest hashes in each class.

    A prefilter limits the sort to about twice the required number of rows.
    """
    labelled_docs = materialize(
        labelled_docs.where(F.col("n_bytes") <= settings.max_bytes)
    )
    class_sizes = F.broadcast(labelled_docs.groupBy("toxic").count())
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    class_window = Window.partitionBy("toxic").orderBy("draw")
    return (
        labelled_docs.join(class_sizes, "toxic")
        .where(expected_rank <= 2 * settings.max_texts)
        .withColumn("nr", F.row_number().over(class_window))
        .where(F.col("nr") <= settings.max_texts)
        .withColumn("bytes_so_far", F.sum("n_bytes").over(class_window))
        .where(F.col("bytes_so_far") <= settings.max_bytes)
        .select("doc_id", "draw", "toxic")
    )


def _extract_features(texts: pa.Array) -> _Features:
    """Return feature counts divided by sqrt(word count), so a term weighs less in longer texts."""
    words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
    hashes = words.hashes()
    rows = offsets_to_row_indices(words.offsets)
    bias_keys = np.arange(len(texts)) << _SLOT_BITS | _BIAS_SLOT
    keys = [bias_keys, _pack_row_and_slot(rows, words.hashes(STEM_BYTES))]
    for offsets in NGRAM_OFFSETS:
        n_grams = max(len(hashes) - offsets[-1], 0)
        gram_hashes = np.zeros(n_grams, np.uint64)
        for offset in offsets:
            gram_hashes = mix_hash64(
                gram_hashes + hashes[offset:][:n_grams] + np.uint64(offset)
            )
        is_same_text = rows[:n_grams] == rows[offsets[-1] :]
        keys.append(_pack_row_and_slot(rows[:n_grams], gram_hashes)[is_same_text])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> _SLOT_BITS
    slots = keys & 2**_SLOT_BITS - 1
    values = counts / np.sqrt(np.diff(words.offsets).clip(1))[rows]
    return _Features(
        rows, slots, np.where(slots == _BIAS_SLOT, 1, values).astype(np.float32)
    )


def _pack_row_and_slot(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return rows << _SLOT_BITS | (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _select_known_features(features: _Features, slots: np.ndarray) -> _Features:
    """Keep the features present in the sorted `slots`, reindexed by their position in it."""
    indices = slots.searchsorted(features.slots).astype(np.int32)
    is_known = slots.take(indices, mode="clip") == features.slots
    return _Features(
        features.rows[is_known], indices[is_known], features.values[is_known]
    )


def _score(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    rows, indices, values = _select_known_features(
        _extract_features(texts), model.slots
    )
    return pa.array(
        _sigmoid(np.bincount(rows, model.weights[indices] * values, len(texts)))
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _fit(settings: FtrlSettings, sample: pa.Table) -> pa.Table:
    """Run FTRL-proximal on the sample and return the non-zero weights by slot."""
    sample = sample.sort_by("draw")
    texts = sample["text"].combine_chunks()
    labels = sample["toxic"].to_numpy()
    slots = _find_frequent_slots(texts, settings.min_texts)
    examples = list(_iter_examples(texts, slots))
    z, n = np.zeros((2, len(slots)))

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        return -thresholded_z / (
            (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
        )

    for epoch in range(settings.epochs):
        for row in np.random.default_rng(epoch).permutation(len(examples)):
            indices, values = examples[row]
            indices = indices.astype(np.intp)
            old_z, old_n = z[indices], n[indices]
            weights = compute_weights(old_z, old_n)
            gradient = (_sigmoid(weights @ values) - labels[row]) * values
            n[indices] = new_n = old_n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha
            z[indices] = old_z + gradient - sigma * weights

    final_weights = compute_weights(z, n)
    return pa.table({"slot": slots, "weight": final_weights}).filter(final_weights != 0)


def _find_frequent_slots(texts: pa.Array, min_texts: int) -> np.ndarray:
    """Return the sorted slots that occur in at least `min_texts` texts, plus the bias slot."""
    slots = np.concatenate(
        [_extract_features(texts[batch]).slots for batch in text_slices(texts)]
    )
    slots.sort()
    shifted = slots[min_texts - 1 :]
    is_frequent = (shifted == slots[: len(shifted)]) & is_run_start(
        slots[: len(shifted)]
    )
    return np.union1d(shifted[is_frequent], [_BIAS_SLOT])


def _iter_examples(
    texts: pa.Array, slots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sparse feature vector as (indices into `slots`, values)."""
    for batch in text_slices(texts):
        rows, indices, values = _select_known_features(
            _extract_features(texts[batch]), slots
        )
        row_boundaries = np.flatnonzero(is_run_start(rows))[1:]
        yield from zip(
            np.split(indices, row_boundaries), np.split(values, row_boundaries)
        )
