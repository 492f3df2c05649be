"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import duckdb
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.runtime.frames import create_local_df

# Intermediate column names used internally by the operators.
INTERNAL_NAMES = (
    "version start end key keys content hash words count shard block row first last language share"
    " draw toxic n_bytes signatures set_id component borders length is_query"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 34 !?",
    "ÉCOLE Ünï İstanbul ΟΔΟΣ straße é",
    "no break here\u0085or\x1cthere",
    "nul\x00byte \x00\x00 \x00",
    "日本語のテキスト 😀👍🏽 \U00011de0࢏",
]


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame of `doc_id` and `text`."""
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        3, "doc_id"
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in INTERNAL_NAMES})


def kept_clashing_columns(row) -> bool:
    return all(row[name] == "mine" for name in INTERNAL_NAMES)


def random_prose(
    rng: Random, n_words: int, syllables: str = "ka to mi ru se na lo pe di bu"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def build_edge_case_rows(texts) -> list[tuple]:
    """Build rows from `texts` plus edge cases, a duplicate row and extreme, reused or null ids."""
    rows = [(i * 7 - 20, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    (first_id, first_text), (_, second_text) = rows[:2]
    return [
        *rows,
        rows[2],
        (None, first_text),
        (2**63 - 1, second_text),
        (first_id, "other text"),
    ]


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).fetchall()


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Simulate executor loss by failing each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)
