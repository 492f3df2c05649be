"""Test language and toxicity classifiers on held-out rows. All words and insults are synthetic."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagemirror.llm import language, queries
from pagemirror.llm.language import identify_language, train_language_filters
from pagemirror.llm.toxicity import FtrlSettings, score_toxicity, train_toxicity
from pagemirror.runtime.frames import create_local_df
from tests.llm.corpora import (
    build_edge_case_rows,
    documents,
    kept_clashing_columns,
    random_prose,
    with_clashing_columns,
)


def create_labelled_texts_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string")


def create_toxic_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def random_languages(rng, n_languages):
    def generate_syllables():
        return " ".join(
            rng.choice("bdfgklmnprstжш") + rng.choice("aeiouéя") for _ in range(12)
        )

    return {f"l{i:02}": generate_syllables() for i in range(n_languages)}


def test_identifies_twenty_languages_despite_label_noise(spark):
    rng = Random(0)
    languages = random_languages(rng, 20)
    train = [
        (lang, random_prose(rng, 60, vocab))
        for lang, vocab in languages.items()
        for _ in range(40)
    ]
    train += [("l00", random_prose(rng, 60, vocab)) for vocab in languages.values()]
    filters = train_language_filters(
        create_labelled_texts_df(spark, [*train, (None, "abc"), ("zz", None)])
    )
    assert sorted(filters.languages) == sorted(languages)
    held_out = [
        (lang, random_prose(rng, 15, vocab).upper())
        for lang, vocab in languages.items()
    ]
    predictions = identify_language(
        create_labelled_texts_df(spark, held_out), filters
    ).collect()
    assert [row.lang_pred for row in predictions] == list(languages)
    assert min(row.score for row in predictions) > 0.8


@pytest.mark.parametrize("docs_per_language", [20, 50_000])
def test_duplicate_training_rows_do_not_change_filters(spark, docs_per_language):
    rng = Random(5)
    syllables = {"a": "ka to mi ru se", "b": "ka to mi lo pe"}
    train = [
        (lang, random_prose(rng, 40, vocab))
        for lang, vocab in syllables.items()
        for _ in range(30)
    ]
    baseline, skewed = (
        train_language_filters(
            create_labelled_texts_df(spark, rows), docs_per_language=docs_per_language
        )
        for rows in (train, train + train[:1] * 20_000)
    )
    assert baseline.planes.any() and np.array_equal(skewed.planes, baseline.planes)


def test_scores_correct_for_false_positives_of_saturated_filter(spark):
    rng = Random(1)
    rich_vocab = " ".join(a + b for a in "bdfgklmnprst" for b in "aeiou")
    train = [
        ("rich", random_prose(rng, 3000, rich_vocab)),
        ("poor", random_prose(rng, 300, "xy wy zy")),
    ]
    filters = train_language_filters(
        create_labelled_texts_df(spark, train), slot_bits=13
    )
    assert dict(zip(filters.languages, filters.false_positive_rates()))["rich"] > 0.75
    unseen_vocab = " ".join(a + b for a in "αβγδεζηθ" for b in "ικλμνξοπ")
    mixed_text = (
        f"{random_prose(rng, 500, 'xy wy zy')} {random_prose(rng, 500, unseen_vocab)}"
    )
    prediction = identify_language(documents(spark, [(1, mixed_text)]), filters).first()
    assert (prediction.lang_pred, prediction.score) == (
        "poor",
        pytest.approx(0.5, abs=0.06),
    )


def random_texts(rng, code_points, n_texts, n_chars):
    letters = [chr(cp) for cp in code_points]
    return ["".join(rng.choices(letters, k=n_chars)) for _ in range(n_texts)]


def test_filter_size_scales_with_largest_language(spark):
    rng = Random(6)
    train = [
        ("zh", text) for text in random_texts(rng, range(0x4E00, 0x5E00), 600, 1000)
    ]
    filters = train_language_filters(
        create_labelled_texts_df(spark, [*train, ("xx", random_prose(rng, 500))])
    )
    assert filters.false_positive_rates().max() <= 0.01
    unrelated_df = documents(
        spark, list(enumerate(random_texts(rng, range(0x430, 0x450), 300, 20)))
    )
    assert (
        max(row.score for row in identify_language(unrelated_df, filters).collect())
        < 0.2
    )


def test_raises_when_filter_size_limit_is_too_small(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_FILTER_BYTES", 2**10)
    with pytest.raises(ValueError, match="'xx' has a false-positive rate"):
        train_language_filters(
            create_labelled_texts_df(spark, [("xx", random_prose(Random(7), 500))])
        )


def test_byte_limit_truncates_only_longest_texts(spark):
    long_texts = random_texts(Random(8), range(0x430, 0x450), 2, 5000)
    short_rows = [("a", "x" * 98), ("b", "y" * 1000)]
    actual, expected = (
        train_language_filters(
            create_labelled_texts_df(spark, short_rows + rows), bytes_per_language=1000
        )
        for rows in (
            [("a", text) for text in long_texts],
            [("a", text[:225]) for text in long_texts],
        )
    )
    assert actual.planes.any() and np.array_equal(actual.planes, expected.planes)


def test_identify_language_handles_edge_cases_ties_and_long_text(spark):
    rng = Random(2)
    shared_text = random_prose(rng, 500)
    train = [
        ("b", shared_text),
        ("a", shared_text),
        ("c", random_prose(rng, 500, "xy wy zy")),
    ]
    mostly_c = f"{random_prose(rng, 50_000)} {random_prose(rng, 150_000, 'xy wy zy')}"
    rows = build_edge_case_rows([shared_text, mostly_c])
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "score", F.lit("old")
    )
    predictions = identify_language(
        docs_df, train_language_filters(create_labelled_texts_df(spark, train))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred == (
            "c" if row.text == mostly_c else "a" if has_letter else "und"
        )
        assert 0 <= row.score <= has_letter and kept_clashing_columns(row)


def test_language_is_undetermined_without_training_data(spark):
    filters = train_language_filters(create_labelled_texts_df(spark, []))
    assert identify_language(documents(spark, [(1, "abc")]), filters).first()[2:] == (
        "und",
        0,
    )
    assert identify_language(documents(spark, []), filters).collect() == []


def test_held_out_language_accuracy_on_sample_corpus(spark, sample_export):
    labels = dict(
        queries.read_table(spark, sample_export).select("doc_id", "lang").collect()
    )
    predictions = queries.document_languages(spark, sample_export).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_learns_toxic_unigrams_bigrams_and_skip_grams(spark):
    rng = Random(3)
    toxic = ["zorg", "vile wug", "go {} away"]
    non_toxic = ["", "wug vile", "away {} go"]

    def generate_text(doc_id: int) -> str:
        phrase = rng.choice(toxic if doc_id % 2 else non_toxic).format(
            random_prose(rng, 1)
        )
        return f"{random_prose(rng, rng.randint(5, 20))} {phrase} {random_prose(rng, rng.randint(5, 20))}"

    docs_df = documents(spark, [(i, generate_text(i)) for i in range(1000)])
    labels_df = create_toxic_labels_df(spark, [(i, i % 2) for i in range(800)])
    model = train_toxicity(docs_df, labels_df)
    held_out = score_toxicity(docs_df.where("doc_id >= 800"), model).collect()
    assert np.mean([(row.score >= 0.5) == row.doc_id % 2 for row in held_out]) > 0.98
    assert len(model.weights) < 200
    retrained = train_toxicity(docs_df.repartition(5), labels_df.union(labels_df))
    assert np.array_equal(retrained.weights, model.weights)


def test_training_sample_is_capped_per_class(spark):
    rows = [(i, f"w{i}") for i in range(200)]
    labels_df = create_toxic_labels_df(spark, [(i, int(i < 20)) for i in range(200)])
    settings = FtrlSettings(l1=0, min_texts=1, max_texts=15)
    _bias, *weights = train_toxicity(
        documents(spark, rows), labels_df, settings
    ).weights
    assert Counter(np.sign(weights)) == {1: 2 * 15, -1: 2 * 15}


def test_score_toxicity_handles_edge_cases_and_long_text(spark):
    rng = Random(4)
    train = [(1000 + i, random_prose(rng, 20) + " zorg" * (i % 2)) for i in range(200)]
    long_toxic_text = random_prose(rng, 200_000) + " zorg" * 20_000
    rows = build_edge_case_rows([random_prose(rng, 20), long_toxic_text])
    labels = [(i, i % 2) for i, _ in train] + [
        (None, 1),
        (-20, None),
        (-6, 0),
        (1, 7),
        (5, 1),
    ]
    model = train_toxicity(
        documents(spark, train + rows), create_toxic_labels_df(spark, labels)
    )
    predictions = score_toxicity(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(rows)
    for row in predictions:
        assert 0 <= row.score <= 1 and (row.score >= 0.5) == (
            row.text == long_toxic_text
        )
        assert kept_clashing_columns(row)


def test_toxicity_score_is_zero_without_labels(spark):
    docs_df = with_clashing_columns(documents(spark, [(1, "zorg")]))
    model = train_toxicity(docs_df, create_toxic_labels_df(spark, []))
    assert score_toxicity(docs_df, model).first().score == 0
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_toxicity_accuracy_on_sample_corpus(spark, sample_export):
    labels_df = queries.read_table(spark, sample_export, "labels")
    predictions = (
        queries.toxicity_scores(spark, sample_export)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        np.mean([row.predicted == row.toxic for row in predictions if row.held_out])
        > 0.96
    )
