"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the corpus directory.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemirror.llm.block_anchors import remove_repeated_passages
from pagemirror.llm.classes import deduplicate_by_cluster
from pagemirror.llm.frames import publish
from pagemirror.llm.language import is_in_known_language, train_language_filters
from pagemirror.llm.packing import pack_documents
from pagemirror.llm.queries import read_table
from pagemirror.llm.simhash import cluster_by_simhash
from pagemirror.llm.text import text_or_empty, word_count
from pagemirror.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from pagemirror.runtime.paths import StoragePath
from pagemirror.runtime.scratch import scratch_folder, short_lived_scratch
from pagemirror.session import build_session

# Minimum score to match a known language, as a fraction of the expected score for texts in that
# language. Low enough that mixed-language texts still pass.
MIN_LANGUAGE_SCORE = 0.2


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the corpus labels. Keep all rows if unlabeled."""
    model = train_toxicity(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    scored = score_toxicity(_with_original_row(docs), model)
    return scored.where(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows whose text matches any language in the `lang` column, or all rows if it has none.

    Texts that are null, empty or contain no letters never match a language.
    """
    filters = train_language_filters(docs)
    if not filters.languages:
        return docs
    return docs.where(is_in_known_language(F.col("text"), filters, MIN_LANGUAGE_SCORE))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Null-id rows are kept."""
    return deduplicate_by_cluster(docs, cluster_by_simhash(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update `n_chars`, and drop rows left with no words.

    Rows without repeats, including those with no text or id, pass through unchanged.
    """
    text = F.col("text")
    has_repeats = F.size("repeats") > 0
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    cleaned = remove_repeated_passages(_with_original_row(docs))
    # Use a generator instead of a row filter so the cleaned text is evaluated only once.
    rows = F.array(F.when(has_repeats, row).otherwise(F.col("row")))
    return cleaned.select(
        F.inline(F.filter(rows, lambda doc: ~has_repeats | (doc["text"] != "")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences by word count; see `pack_documents` for the output."""
    return pack_documents(
        docs.select("doc_id", word_count(text_or_empty()).alias("n_tokens"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Outputs are kept until the application exits."""
    return prepare_corpus(spark, sf_dir, str(scratch_folder(spark)))


def prepare_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write each stage's output as Parquet to `output_dir/<stage>` and return the final table.

    The final table holds the packing assignments; the cleaned texts are in the preceding table.
    The job resumes after the latest stage whose table exists, so an interruption loses at most one
    stage and earlier tables can be deleted. Each corpus therefore needs its own `output_dir`.
    """
    output = StoragePath(spark, output_dir)
    completed_stages = [
        i for i, (name, _) in enumerate(STAGES, 1) if (output / name).exists()
    ]
    n_done = max(completed_stages, default=0)

    def read_stage_output(name: str) -> DataFrame:
        return spark.read.parquet(str(output / name))

    docs = (
        read_stage_output(STAGES[n_done - 1][0])
        if n_done
        else read_table(spark, sf_dir)
    )
    for name, stage in STAGES[n_done:]:
        with short_lived_scratch():
            publish(stage(spark, docs, sf_dir), output, name)
        docs = read_stage_output(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a text corpus and pack it into sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages' tables; give it again to resume"
    )
    args = parser.parse_args(argv)
    prepare_corpus(build_session(), args.corpus, args.output)


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select operator inputs, nesting the original in `row` so output columns can't replace it."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
