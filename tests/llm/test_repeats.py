"""Test word- and byte-level substring deduplication against a brute-force sliding-window index."""

import re
from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest

from pagemirror.llm import queries
from pagemirror.llm.block_anchors import remove_repeated_passages
from pagemirror.llm.sql import REPEATED_PASSAGES_SQL
from pagemirror.llm.suffix_levels import SuffixLevels, remove_repeated_bytes
from tests.llm.corpora import (
    build_edge_case_rows,
    documents,
    kept_clashing_columns,
    random_prose,
    fetch_sql_rows,
    with_clashing_columns,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def windows(tokens, width):
    return [tokens[start : start + width] for start in range(len(tokens) - width + 1)]


def merge_spans(starts, width):
    covered = sorted({start + offset for start in starts for offset in range(width)})
    runs = [list(run) for _, run in groupby(enumerate(covered), lambda x: x[1] - x[0])]
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def without(tokens, spans):
    removed_positions = {pos for start, end in spans for pos in range(start, end)}
    return [token for pos, token in enumerate(tokens) if pos not in removed_positions]


def repeated_word_spans(rows, width):
    windows_by_row = {
        row: windows(tuple(split_words(row[1])), width)
        for row in rows
        if row[0] is not None
    }
    counts = Counter(
        window for row_windows in windows_by_row.values() for window in row_windows
    )
    return {
        row: merge_spans(
            [pos for pos, window in enumerate(row_windows) if counts[window] > 1], width
        )
        for row, row_windows in windows_by_row.items()
    }


def repeated_byte_spans(rows, width):
    seen, spans_by_row = set(), {}
    for row in sorted(
        {row for row in rows if row[0] is not None}, key=lambda row: row[0]
    ):
        starts = []
        for pos, window in enumerate(windows((row[1] or "").encode(), width)):
            starts += [pos] * (window in seen)
            seen.add(window)
        spans_by_row[row] = merge_spans(starts, width)
    return spans_by_row


def check_passages(spark, rows, width, **options):
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "text AS original"
    )
    actual = remove_repeated_passages(docs, width, **options).collect()
    expected = repeated_word_spans(rows, width)
    assert Counter((row.doc_id, row.original) for row in actual) == Counter(rows)
    for row in actual:
        removed_spans = expected.get((row.doc_id, row.original), [])
        assert row.repeats == removed_spans
        assert split_words(row.text) == without(
            split_words(row.original), removed_spans
        )
        assert removed_spans or row.text == row.original
        assert kept_clashing_columns(row)


def check_bytes(spark, rows, width, **options):
    docs = with_clashing_columns(documents(spark, rows))
    actual = remove_repeated_bytes(docs, width, **options).collect()
    expected = repeated_byte_spans(rows, width)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        removed_spans = expected.get((row.doc_id, row.text), [])
        assert row.repeats == removed_spans
        assert row.kept_bytes == bytes(
            without((row.text or "").encode(), removed_spans)
        )
        assert row.kept_text == row.kept_bytes.decode(errors="replace")
        assert kept_clashing_columns(row)


def random_overlapping_texts(rng, n_texts):
    """Generate texts that mix new prose with roughly window-sized excerpts of earlier texts."""
    texts = [random_prose(rng, 200)]
    for _ in range(n_texts):
        parts = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts).split()
            start = rng.randrange(len(source))
            parts += [
                random_prose(rng, rng.randint(0, 30)),
                *source[start : start + rng.randint(10, 70)],
            ]
        texts.append(rng.choice([" ", " ", "\n", " \t"]).join(parts))
    return texts


@pytest.mark.parametrize("check, width", [(check_passages, 35), (check_bytes, 100)])
def test_handles_shared_passages_periodic_text_and_edge_case_rows(spark, check, width):
    rng = Random(1)
    passage = random_prose(rng, 40)
    texts = [
        *random_overlapping_texts(rng, 60),
        f"{passage} and {passage}",
        "ab " * 900,
        "é" * 700,
        "ü" + "é" * 60,
    ]
    check(spark, build_edge_case_rows(texts), width)


@pytest.mark.parametrize(
    "check, width", [(check_passages, 1), (check_passages, 10), (check_bytes, 19)]
)
def test_handles_dense_overlaps_in_binary_alphabet_texts(spark, check, width):
    rng = Random(width)
    texts = [
        " ".join(rng.choices(["a", "\x00"], k=rng.randint(0, 40))) for _ in range(60)
    ]
    check(spark, list(enumerate(texts)), width, shard_bytes=200)


@pytest.mark.parametrize("check, width", [(check_passages, 35), (check_bytes, 100)])
def test_high_frequency_passage_is_split_across_shards(spark, check, width):
    rng = Random(2)
    passage = random_prose(rng, 50)
    line = random_prose(rng, 10)
    prefixes = [random_prose(rng, 20) for _ in range(150)]
    texts = [
        f"{rng.choice(prefixes)} {shared} {random_prose(rng, 9)}"
        for shared in [passage, line] * 150
    ]
    check(spark, list(enumerate(texts)), width, shard_bytes=2000)


@pytest.mark.parametrize("check, width", [(check_passages, 35), (check_bytes, 100)])
def test_detects_repeat_at_end_of_long_text(spark, check, width):
    rng = Random(3)
    passage = random_prose(rng, 36)
    check(
        spark,
        [
            (2, f"{random_prose(rng, 100_000)} {passage}"),
            (1, passage),
            (3, "w" * 20_000),
        ],
        width,
    )


def test_detects_window_sized_repeat_at_every_alignment(spark):
    rng = Random(4)
    texts = []
    for offset in range(19):
        for n_words in (34, 35):
            passage = random_prose(rng, n_words)
            texts += [
                f"{'left ' * offset}{passage} one",
                f"{'other ' * (offset * 7 % 19)}{passage}",
            ]
    check_passages(spark, list(enumerate(texts)), 35)


def test_preserves_whitespace_around_remaining_words(spark):
    docs = documents(spark, [(1, " A\n\nb c d\tE\n"), (2, "b  c d")])
    cleaned_df = remove_repeated_passages(docs, window=3)
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: " A\n\nE\n",
        2: "",
    }


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_empty_input(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_suffix_levels_merge_as_binary_counter_and_stay_sorted():
    data = np.frombuffer(random_prose(Random(5), 200).encode(), np.uint8)
    index = SuffixLevels(data, depth=6)
    for n_batches, batch in enumerate(
        np.array_split(np.arange(len(data) - 5), 11), start=1
    ):
        index.add(batch)
        assert sum(2**rank for rank in index.levels) == n_batches
        for level in index.levels.values():
            prefixes = [data[pos : pos + 6].tobytes() for pos in level]
            assert prefixes == sorted(set(prefixes))


def test_repeated_passages_match_sql_on_sample_corpus(spark, sample_export):
    actual = queries.repeated_passages(spark, sample_export).collect()
    assert sorted(actual) == sorted(
        fetch_sql_rows(sample_export, REPEATED_PASSAGES_SQL)
    )


def test_repeated_bytes_match_brute_force_on_sample_corpus(spark, sample_export):
    rows = queries.read_table(spark, sample_export).select("doc_id", "text").collect()
    expected = []
    for (doc_id, text), removed_spans in repeated_byte_spans(rows, 100).items():
        data = text.encode()
        kept_bytes = bytes(without(data, removed_spans))
        digest = sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(kept_bytes), len(removed_spans), digest)
        )
    assert sorted(queries.repeated_bytes(spark, sample_export).collect()) == expected
