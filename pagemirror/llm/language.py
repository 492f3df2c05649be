"""Language identification using bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
stored with one bit per language in each slot, so a few lookups return a bitmask of all languages
that contain an n-gram. The predicted language is the one with the most hits in a text, after
correcting for its filter's false-positive rate.

Logographic and syllabic scripts, such as Chinese, have too many long n-grams for any sample to
cover, so they use unigrams and bigrams instead.
"""

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemirror.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    rolling_hashes,
)
from pagemirror.llm.frames import (
    materialize,
    make_text_udf,
    text_slices,
    with_struct_fields,
)
from pagemirror.llm.text import text_or_empty
from pagemirror.runtime.frames import create_local_df, sum_or_zero

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

# Every Python worker holds all filters in memory. Going below the minimum size would save nothing.
MAX_FILTER_BYTES = 2**29
MIN_SLOT_BITS = 21

# A language is well represented if it has at least this many texts, and n-grams found in multiple
# texts account for at least this fraction of its n-gram occurrences.
MIN_SUPPORTING_TEXTS = 30
MIN_CONFIRMED_SHARE = 0.75

# Lower bound on a language's expected score. Without it, any text could match the language.
MIN_EXPECTED_SCORE = 0.05

_N_HASHES = 2
_SIZE_MARGIN = 1.05
_LOGOSYLLABIC_ORDERS = (1, 2)
_LOGOSYLLABIC_NAME_PATTERN = re.compile("SYLLAB|IDEOGRA|HIEROGLYPH|CUNEIFORM")
_NGRAM_SCHEMA = "language int, gram bigint, n bigint, is_confirmed boolean"
_TRAINING_SLICE_BYTES = 2**21
_SPACE = ord(" ")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, ordered from most to least frequent.

    The filter for language `i` is bit `i % 8` of `planes[i // 8]`. `expected_scores` estimates each
    language's score on its own labelled texts, or on those outside the training sample if any.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    orders: tuple[int, ...]
    expected_scores: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the probability that each language's filter matches an unseen n-gram."""
        bit_counts = [
            np.count_nonzero(plane & 1 << bit)
            for plane in self.planes
            for bit in range(8)
        ]
        fill_ratios = np.array(bit_counts)[: len(self.languages)] / (
            self.planes.shape[1] + 1
        )
        return fill_ratios**_N_HASHES


def train_language_filters(
    labelled: DataFrame,
    orders: tuple[int, ...] = (3, 5),
    slot_bits: int | None = None,
    docs_per_language: int = 5000,
    min_relative_rate: float = 0.1,
    bytes_per_language: int = 2**25,
    max_false_positive_rate: float = 0.01,
) -> LanguageFilters:
    """Train the Bloom filters on rows where both `text` and `lang` are non-null.

    About `docs_per_language` distinct texts are sampled per language by text hash. Duplicates count
    once, so they neither dominate the sample nor lower the sampling rate. If a language's sample
    exceeds `bytes_per_language`, its longest texts are truncated.

    The filters are sized so that the fullest meets `max_false_positive_rate`, and a `ValueError` is
    raised if that needs more than `MAX_FILTER_BYTES`. Set `slot_bits` to use `2**slot_bits` bits
    per filter regardless of the false-positive rate.

    An n-gram is excluded from a language's filter if its frequency is below `min_relative_rate`
    times its frequency in another language. Otherwise, quotations and label noise would put every
    n-gram in every filter. Well-represented languages also exclude n-grams found in only one text,
    so a mislabelled text cannot match on its own n-grams. Languages with few texts for their
    alphabet keep them. More than `MAX_LANGUAGES` languages raises a `ValueError`.
    """
    labelled = labelled.select("text", "lang").dropna()
    counts_df = labelled.groupBy("lang").agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("text").alias("n_texts")
    )
    counts = counts_df.orderBy(F.desc("n_rows"), "lang").take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = create_local_df(
        labelled.sparkSession,
        [(row.lang, i, row.n_texts) for i, row in enumerate(counts)],
        "lang string, language int, n_texts bigint",
    )
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    sample_df = materialize(
        labelled.join(F.broadcast(languages), "lang")
        .where(hash_fraction < docs_per_language / F.col("n_texts"))
        .select("language", F.make_valid_utf8("text").alias("text"))
        .distinct()
        .withColumn("n_bytes", F.octet_length("text"))
    )
    limits = _compute_text_byte_limits(sample_df, bytes_per_language)
    limits_df = create_local_df(
        labelled.sparkSession, limits.items(), "language int, max_bytes int"
    )
    truncated_text = (
        F.col("text").cast("binary").substr(F.lit(1), F.col("max_bytes")).cast("string")
    )
    ngrams = (
        sample_df.join(F.broadcast(limits_df), "language", "left")
        .select(
            "language",
            F.coalesce(F.make_valid_utf8(truncated_text), "text").alias("text"),
        )
        .mapInArrow(partial(_count_ngrams, orders), _NGRAM_SCHEMA)
    )
    typical_ngrams = materialize(
        _select_typical_ngrams(ngrams, languages, min_relative_rate)
    )
    is_subsampled = np.array([row.n_texts > docs_per_language for row in counts], bool)
    is_subsampled[list(limits)] = True
    expected_scores = np.where(
        is_subsampled, _leave_one_out_scores(typical_ngrams, len(counts)), 1.0
    )
    n_planes = -(-len(counts) // 8)
    n_bits = slot_bits or _choose_slot_bits(
        typical_ngrams, n_planes, max_false_positive_rate
    )
    planes = np.zeros((n_planes, 2**n_bits), np.uint8)
    slots = _build_filter_slots(typical_ngrams, n_bits).toArrow()
    planes[slots["plane"].to_numpy(), slots["slot"].to_numpy()] = slots[
        "mask"
    ].to_numpy()
    filters = LanguageFilters(
        tuple(row.lang for row in counts), planes, orders, expected_scores
    )
    for name, rate in zip(filters.languages, filters.false_positive_rates()):
        if not slot_bits and rate > max_false_positive_rate:
            raise ValueError(
                f"the filter of '{name}' has a false-positive rate of {rate:.2g}, above"
                f" {max_false_positive_rate}; lower bytes_per_language"
            )
    return filters


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score`, the fraction of n-grams it matches.

    Ties go to the language with more training rows, then to the first by name. Texts that are null
    or contain no letters get "und" with score 0, as do all texts if no languages were trained.
    """
    classify = partial(_classify, filters, filters.false_positive_rates())
    predict_udf = make_text_udf(classify, "lang_pred string, score double")
    return with_struct_fields(docs, predict_udf(F.make_valid_utf8(text_or_empty())))


def is_in_known_language(
    text: Column, filters: LanguageFilters, min_score: float
) -> Column:
    """Check whether the text reaches `min_score` times the expected score for any language."""
    predicate = partial(
        _matches_any_language, filters, filters.false_positive_rates(), min_score
    )
    return make_text_udf(predicate, "boolean")(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )


def _compute_text_byte_limits(sample_df: DataFrame, max_bytes: int) -> dict[int, int]:
    """For each language over `max_bytes`, return the largest per-text limit that fits the budget."""
    n_bytes = F.col("n_bytes")
    language_window = Window.partitionBy("language")
    length_window = language_window.orderBy(n_bytes)
    # Keep shorter texts intact and split the remaining budget among this text and the longer ones.
    used_bytes = (
        F.sum(n_bytes).over(length_window.rowsBetween(Window.unboundedPreceding, 0))
        - n_bytes
    )
    n_remaining = (
        F.count("*").over(language_window) - F.row_number().over(length_window) + 1
    )
    limits = (
        sample_df.select(
            "language",
            n_bytes,
            F.floor((max_bytes - used_bytes) / n_remaining).alias("share"),
        )
        .groupBy("language")
        .agg(F.max("share"), F.sum(n_bytes).alias("total"))
    )
    return dict(limits.where(F.col("total") > max_bytes).drop("total").collect())


def _select_typical_ngrams(
    ngrams: DataFrame, languages: DataFrame, min_relative_rate: float
) -> DataFrame:
    # Texts never span slices, so an n-gram reported by multiple slices occurs in multiple texts.
    in_multiple_texts = (F.bool_or("is_confirmed") | (F.count("*") > 1)).alias(
        "is_confirmed"
    )
    counts = materialize(
        ngrams.groupBy("language", "gram").agg(F.sum("n").alias("n"), in_multiple_texts)
    )
    n = F.col("n")
    is_confirmed = F.col("is_confirmed")
    totals = counts.groupBy("language").agg(
        F.sum(n).alias("total"),
        sum_or_zero(F.when(is_confirmed, n)).alias("n_confirmed"),
    )
    rate = n / F.col("total")
    confirmed_share = F.col("n_confirmed") / F.col("total")
    is_sparse = (F.col("n_texts") < MIN_SUPPORTING_TEXTS) | (
        confirmed_share < MIN_CONFIRMED_SHARE
    )
    return (
        counts.join(F.broadcast(totals), "language")
        .join(F.broadcast(languages), "language")
        .where(is_confirmed | is_sparse)
        .withColumn(
            "relative_rate", rate / F.max(rate).over(Window.partitionBy("gram"))
        )
        .where(F.col("relative_rate") >= min_relative_rate)
        .select(
            "language", "gram", F.when(is_confirmed, n).alias("n_confirmed"), "total"
        )
    )


def _leave_one_out_scores(typical_ngrams: DataFrame, n_languages: int) -> np.ndarray:
    """Return the fraction of each language's n-gram occurrences covered by its other texts.

    This scores each sampled text as if it were held out, so no validation sample is needed.
    """
    coverage = sum_or_zero(F.col("n_confirmed")) / F.max("total")
    scores = dict(typical_ngrams.groupBy("language").agg(coverage).collect())
    return np.array(
        [max(scores.get(i, 0), MIN_EXPECTED_SCORE) for i in range(n_languages)]
    )


def _choose_slot_bits(
    typical_ngrams: DataFrame, n_planes: int, false_positive_rate: float
) -> int:
    """Return the slot bits the fullest filter needs to meet the target rate, within size limits."""
    max_ngrams = (
        typical_ngrams.groupBy("language").count().agg(F.max("count")).first()[0] or 1
    )
    fill_ratio = false_positive_rate ** (1 / _N_HASHES)
    n_slots = _SIZE_MARGIN * _N_HASHES * max_ngrams / -math.log1p(-fill_ratio)
    max_slot_bits = (MAX_FILTER_BYTES // max(n_planes, 1)).bit_length() - 1
    return min(max(math.ceil(math.log2(n_slots)), MIN_SLOT_BITS), max_slot_bits)


def _build_filter_slots(ngrams: DataFrame, slot_bits: int) -> DataFrame:
    """Compute the filters' non-zero bytes, using bit ranges of each n-gram hash as slot indices."""
    slots = [
        F.shiftrightunsigned("gram", i * slot_bits)
        .bitwiseAND(2**slot_bits - 1)
        .cast("int")
        for i in range(_N_HASHES)
    ]
    return (
        ngrams.withColumn("slot", F.explode(F.array(*slots)))
        .groupBy(F.shiftright("language", 3).cast("short").alias("plane"), "slot")
        .agg(F.bit_or(F.expr("shiftleft(1, language % 8)")).cast("short").alias("mask"))
    )


def _count_ngrams(
    orders: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(batch["language"].to_numpy() == language)
            for text_slice in text_slices(texts, _TRAINING_SLICE_BYTES):
                code_points, row_indices, _ = _normalize_to_code_points(
                    texts[text_slice]
                )
                yield _aggregate_ngram_counts(
                    language, *_hash_ngrams(code_points, row_indices, orders)
                )


def _aggregate_ngram_counts(
    language: int, ngrams: np.ndarray, row_indices: np.ndarray
) -> pa.RecordBatch:
    """Count each distinct n-gram and flag those that occur in more than one row."""
    encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
    distinct = encoded.dictionary
    ngram_indices = encoded.indices.to_numpy()
    reference_row = np.zeros(len(distinct), row_indices.dtype)
    is_confirmed = np.zeros(len(distinct), bool)
    reference_row[ngram_indices] = row_indices
    is_confirmed[ngram_indices[reference_row[ngram_indices] != row_indices]] = True
    return pa.record_batch(
        {
            "language": np.full(len(distinct), language, np.int32),
            "gram": distinct,
            "n": np.bincount(ngram_indices),
            "is_confirmed": is_confirmed,
        }
    )


def _score_languages(
    filters: LanguageFilters, by_chance: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return the n-gram hit rate per text and language, or -1 for texts with no letters."""
    code_points, row_indices, has_letter = _normalize_to_code_points(texts)
    ngrams, row_indices = _hash_ngrams(code_points, row_indices, filters.orders)
    ngram_counts = np.bincount(row_indices, minlength=len(texts))[:, None]
    hits = _count_filter_hits(filters.planes, ngrams, row_indices, len(texts))[
        :, : len(filters.languages)
    ]
    scores = ((hits / ngram_counts.clip(1) - by_chance) / (1 - by_chance)).clip(0, 1)
    return np.where(has_letter[:, None], scores, -1)


def _matches_any_language(
    filters: LanguageFilters, by_chance: np.ndarray, min_score: float, texts: pa.Array
) -> pa.BooleanArray:
    meets_threshold = (
        _score_languages(filters, by_chance, texts)
        >= min_score * filters.expected_scores
    )
    return pa.array(meets_threshold.any(axis=1))


def _classify(
    filters: LanguageFilters, by_chance: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    # Append "und" last so that it is selected only when no language has a valid score.
    scores = np.column_stack(
        [_score_languages(filters, by_chance, texts), np.zeros(len(texts))]
    )
    predictions = pa.array([*filters.languages, UNDETERMINED]).take(
        scores.argmax(axis=1)
    )
    return pa.StructArray.from_arrays(
        [predictions, scores.max(axis=1)], ["lang_pred", "score"]
    )


def _count_filter_hits(
    planes: np.ndarray, ngrams: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count the n-grams in each row that match each language's Bloom filter."""
    n_slots = planes.shape[1]
    slots = [
        (ngrams // n_slots**i & n_slots - 1).view(np.int64) for i in range(_N_HASHES)
    ]
    hits = np.zeros((n_rows, len(planes), 8))
    for i, plane in enumerate(planes):
        masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
        mask_counts = np.bincount(row_indices * 256 + masks, minlength=n_rows * 256)
        hits[:, i] = mask_counts.reshape(n_rows, 256) @ _BITS_OF_BYTE
    return hits.reshape(n_rows, 8 * len(planes))


def _normalize_to_code_points(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words delimited by single spaces.

    Return the code points, their row indices and a mask of the texts that contain a letter.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets([len(text) for text in padded])
    distinct = np.flatnonzero(np.bincount(code_points))
    char_map = np.full(distinct[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(distinct[-1] + 1, bool)
    for code_point in distinct.tolist():
        is_letter[code_point] = chr(code_point).isalpha()
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    normalized = char_map.take(code_points)
    keep_mask = normalized != _SPACE
    keep_mask[1:] |= normalized[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    return normalized[keep_mask], offsets_to_row_indices(offsets)[keep_mask], has_letter


def _is_logosyllabic(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that represent a whole word or syllable."""
    lookup = np.bincount(code_points) > 0
    for code_point in np.flatnonzero(lookup).tolist():
        is_wide = unicodedata.east_asian_width(chr(code_point)) == "W"
        lookup[code_point] = is_wide or bool(
            _LOGOSYLLABIC_NAME_PATTERN.search(unicodedata.name(chr(code_point), ""))
        )
    return lookup.take(code_points)


def _hash_ngrams(
    code_points: np.ndarray, row_indices: np.ndarray, orders: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every n-gram that does not cross a row boundary.

    N-grams containing a logosyllabic character use `_LOGOSYLLABIC_ORDERS`; all others use `orders`.
    """
    is_logosyllabic = _is_logosyllabic(code_points)
    logosyllabic_orders = _LOGOSYLLABIC_ORDERS if is_logosyllabic.any() else ()
    hashes, hash_rows = [], []
    for order in sorted({*orders, *logosyllabic_orders}):
        ngrams = rolling_hashes(code_points, order)
        start_rows = row_indices[: len(ngrams)]
        has_logosyllabic = np.logical_or.reduce(
            [is_logosyllabic[i : i + len(ngrams)] for i in range(order)]
        )
        keep_mask = np.where(
            has_logosyllabic, order in logosyllabic_orders, order in orders
        )
        keep_mask &= start_rows == row_indices[order - 1 :]
        hashes.append(ngrams[keep_mask])
        hash_rows.append(start_rows[keep_mask])
    return np.concatenate(hashes), np.concatenate(hash_rows)
