"""Test the corpus pipeline on known cases. All texts, including the toxic term, are synthetic."""

import shutil
from collections import Counter
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagemirror.llm.frames import materialize
from pagemirror.llm.language import train_language_filters
from pagemirror.runtime.frames import create_local_df
from pagemirror.runtime.paths import StoragePath
from tests.llm.corpora import (
    documents,
    fail_first_task_attempt,
    random_prose,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# ID of the document whose language does not appear in any row's label.
FOREIGN = 403


def write_corpus(spark, corpus_dir, texts, labels) -> str:
    rows = [
        (
            doc_id,
            text,
            None if doc_id == FOREIGN else "xx",
            None,
            len(text) if text else None,
        )
        for doc_id, text in texts
    ]
    create_local_df(spark, rows, SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def planted():
    rng = Random(0)
    clean = [(i, random_prose(rng, 60)) for i in range(200)]
    passage = random_prose(rng, 55)
    unique_texts = [random_prose(rng, 100) for _ in range(2)]
    return {
        "clean": [
            *clean,
            (None, random_prose(rng, 60)),
            (250, random_prose(rng, 20_000)),
        ],
        "toxic": [
            (i, f"{random_prose(rng, 30)} zorg {random_prose(rng, 30)} Zorg!")
            for i in range(300, 400)
        ],
        "unreadable": [
            (400, None),
            (401, ""),
            (402, "12 34"),
            (FOREIGN, "совсем другой язык"),
        ],
        "copies": [clean[3], (500, clean[5][1]), (501, clean[5][1].upper())],
        "borrowing": [
            (600, f"{passage}\n{unique_texts[0]}"),
            (601, f"{passage} {unique_texts[1]}"),
        ],
        "borrowed": [(602, passage)],
        "cut": [(600, unique_texts[0]), (601, unique_texts[1])],
    }


def test_each_stage_removes_only_its_target_cases(spark, tmp_path, planted):
    def get_rows(*categories):
        return [row for category in categories for row in planted[category]]

    labels = [(i, 0) for i in (*range(150), 250)] + [(i, 1) for i in range(300, 380)]
    categories = ["toxic", "unreadable", "copies", "borrowed", "borrowing", "clean"]
    corpus_dir = write_corpus(spark, tmp_path, get_rows(*categories), labels)
    docs = with_clashing_columns(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    result_columns = ["score", "lang_pred", "repeats", "n_tokens"]
    docs = docs.withColumns(dict.fromkeys(result_columns, F.lit("mine")))
    input_dtypes = docs.dtypes

    expected_by_stage = [
        categories[1:],
        categories[2:],
        categories[3:],
        ["cut", "clean"],
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, corpus_dir))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert Counter(row[:2] for row in rows) == Counter(get_rows(*expected))
        assert all(set(row[5:]) == {"mine"} for row in rows)
        assert all(row.n_chars == len(row.text) for row in rows if row.text)

    token_counts_df = (
        corpus_pipeline.run(spark, corpus_dir).groupBy("doc_id").sum("n_tokens")
    )
    word_counts = {
        doc_id: len(text.split())
        for doc_id, text in get_rows("cut", "clean")
        if doc_id is not None
    }
    assert dict(token_counts_df.collect()) == word_counts


def test_drops_mislabeled_documents_in_unknown_languages(spark, planted):
    rows = [
        *planted["clean"],
        (700, "совсем другой язык " * 50),
        (701, "qzxv wjfh gycq xwzj"),
    ]
    docs = documents(spark, [*rows, rows[-1]]).withColumn("lang", F.lit("xx"))
    actual = corpus_pipeline.drop_unknown_languages(spark, docs, "").collect()
    assert Counter(row[:2] for row in actual) == Counter(planted["clean"])


def test_keeps_languages_with_too_little_overlap_to_cross_validate(spark):
    rng = Random(1)
    characters = [chr(code_point) for code_point in range(0x4E00, 0x5E00)]
    rows = [(i, "".join(rng.choices(characters, k=40)), "zh") for i in range(100)]
    rows += [
        (200, "μία γλώσσα " * 9, "el"),
        (201, "μία γλώσσα", "el"),
        (202, "εδώ πέρα", "el"),
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string, lang string")
    assert (
        sorted(corpus_pipeline.drop_unknown_languages(spark, docs, "").collect())
        == rows
    )


@pytest.mark.parametrize(
    ("points", "n_chars", "n_texts", "settings"),
    [
        (range(0x4E00, 0x5E00), 40, 20_000, {}),
        (range(0x4E00, 0x5E00), 40, 2000, {"docs_per_language": 50}),
        (range(0x561, 0x587), 200, 2000, {"docs_per_language": 50}),
    ],
)
def test_keeps_sparse_language_exceeding_training_sample_size(
    spark, planted, monkeypatch, points, n_chars, n_texts, settings
):
    train = partial(train_language_filters, **settings)
    monkeypatch.setattr(corpus_pipeline, "train_language_filters", train)
    rng = Random(1)
    letters = [chr(code_point) for code_point in points]
    rows = [(i, "".join(rng.choices(letters, k=n_chars)), "yy") for i in range(n_texts)]
    rows += [(n_texts + i, text, "xx") for i, text in planted["clean"][:200]]
    unknown_lang_rows = [
        (-1, "совсем другой язык", None),
        (-2, "전혀 다른 언어입니다", None),
    ]
    docs = create_local_df(
        spark, rows + unknown_lang_rows, "doc_id bigint, text string, lang string"
    )
    actual = sorted(corpus_pipeline.drop_unknown_languages(spark, docs, "").collect())
    assert len(actual) == len(rows)
    assert actual == rows


def test_deduplication_tolerates_task_retries(spark, planted):
    rows = planted["clean"][:10] + planted["copies"] + planted["borrowing"]
    docs = materialize(documents(spark, rows))
    for stage in (
        corpus_pipeline.drop_near_duplicates,
        corpus_pipeline.cut_repeated_passages,
    ):
        docs = materialize(stage(spark, fail_first_task_attempt(docs), ""))
    assert sorted(docs.collect()) == planted["clean"][:10] + planted["cut"]


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(spark, tmp_path, [(i, "word") for i in range(10)], [])
    output_dir = tmp_path / "prepared"
    calls = []
    scratch_files = []

    def keep_even_ids(spark, docs, sf_dir):
        calls.append("even")
        even_df = materialize(docs.where("doc_id % 2 = 0"))
        scratch_files.extend(even_df.inputFiles())
        return even_df

    def keep_low_ids(spark, docs, sf_dir):
        calls.append("low")
        if calls.count("low") == 1:
            return docs.where("IF(doc_id = 8, raise_error('made-up failure'), true)")
        return docs.where("doc_id < 5")

    def collect_ids(docs):
        return sorted(row.doc_id for row in docs.collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even_ids), ("low", keep_low_ids)]
    )
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.prepare_corpus(spark, corpus_dir, str(output_dir))
    assert StoragePath(spark, output_dir).names() == ["even"]
    assert scratch_files and not any(
        StoragePath(spark, file).exists() for file in scratch_files
    )

    corpus_pipeline.main([corpus_dir, str(output_dir)])
    assert collect_ids(spark.read.parquet(f"{output_dir}/even")) == [0, 2, 4, 6, 8]
    assert collect_ids(spark.read.parquet(f"{output_dir}/low")) == [0, 2, 4]

    last_stage_only_dir = tmp_path / "only_last"
    shutil.copytree(output_dir / "low", last_stage_only_dir / "low")
    assert collect_ids(
        corpus_pipeline.prepare_corpus(spark, corpus_dir, str(last_stage_only_dir))
    ) == [0, 2, 4]
    assert calls == ["even", "low", "low"]


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
