"""Builders for small test records, pages and exports. All data is synthetic."""

import hashlib
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemirror.config import PROJECTS
from pagemirror.operators.records import content_hash, with_record_key
from pagemirror.operators.snapshots import LandedRuns
from pagemirror.runs import Run
from pagemirror.runtime.frames import create_local_df
from pagemirror.sources.export import SCHEMAS

START = datetime(2030, 1, 7, 2, 0)

_ALL_SCHEMAS = {
    **SCHEMAS,
    "events": "event_id bigint, props string",
    "lineitem": "l_orderkey bigint, l_linenumber int",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def to_compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def member(
    member_id: object, organisation_id: object = None, role: object = "Researcher"
) -> dict:
    return {"role": role, "member_id": member_id, "organisation_id": organisation_id}


def leader(member_id: object, organisation_id: object = None) -> dict:
    return member(member_id, organisation_id, "Project leader")


def record(project_id: object, *members: dict, **fields: object) -> dict:
    members_field = {"project_members": list(members)} if members else {}
    return {"project_id": project_id, **fields, **members_field}


def page(
    *records: object, pages: object = 1, indent: int | None = None, **meta: object
) -> str:
    return json.dumps(
        {"meta": {"pages": pages, **meta}, "projects": list(records)}, indent=indent
    )


def fuzz_json(text: str, n_attempts: int) -> set[str]:
    """Return variants of a JSON string with a few characters inserted, replaced or deleted."""
    rng, variants = Random(0), set()
    for _ in range(n_attempts):
        variant = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(variant) + 1)
            char = rng.choice([*'{}[]",:\\ 0.e-', ""])
            variant = variant[:pos] + char + variant[pos + rng.randrange(3) :]
        variants.add(variant)
    return variants


def run(run_id: int, environment: str = "prod", last_n: int | None = None) -> Run:
    """Build a one-hour run that starts `run_id` weeks after `START`."""
    started_at = START + timedelta(weeks=run_id)
    return Run(run_id, environment, started_at, started_at + timedelta(hours=1), last_n)


def listing(listing_id: int) -> dict:
    host = f"host{listing_id % 2}.example"
    return {
        "listing_id": listing_id,
        "host": host,
        "url": f"https://{host}/{listing_id}",
    }


def landed_page(
    run_id: int, page_nr: int, body: str, listing_id: int = 1, minute: float = 0
) -> dict:
    page_fields = {"run_id": run_id, "page_nr": page_nr, **listing(listing_id)}
    return {**page_fields, "landed_at": START + timedelta(minutes=minute), "body": body}


def response(
    run_id: int,
    page_nr: int,
    body: str | None,
    attempt: int = 1,
    status: int | None = 200,
    listing_id: int = 1,
    minute: float = 0,
    delay: float = 0,
) -> dict:
    requested_at = START + timedelta(minutes=minute)
    return {
        **landed_page(run_id, page_nr, body, listing_id),
        "attempt": attempt,
        "requested_at": requested_at,
        "logged_at": requested_at + timedelta(minutes=delay),
        "elapsed_ms": status and status + 37 * page_nr,
        "http_status": status,
    }


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = [
        column.replace("`", "").split() for column in _ALL_SCHEMAS[name].split(",")
    ]
    return pa.Table.from_pylist(
        rows, pa.schema((n, _ARROW_TYPES[t]) for n, t in columns)
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), _ALL_SCHEMAS[name])


def write_export(folder: Path, **tables: list[dict]) -> str:
    """Write the given rows as a Parquet export. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in _ALL_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def raw_rows(spark: SparkSession, *records: dict) -> DataFrame:
    json_df = create_local_df(
        spark, [[to_compact_json(r)] for r in records], "project string"
    )
    keyed_df = with_record_key(json_df).withColumn("row_hash", content_hash("project"))
    return keyed_df.select(PROJECTS.raw_columns)


def build_landed_runs(
    spark: SparkSession, runs: list[Run], pages: list[dict], n_listings: int = 1
) -> LandedRuns:
    listings_df = table(spark, "listings", [listing(i + 1) for i in range(n_listings)])
    return LandedRuns(runs, listings_df, table(spark, "landed_pages", pages))


def build_single_page_runs(spark: SparkSession, *snapshots: list[dict]) -> LandedRuns:
    """Build one single-page prod run per snapshot, with run ids starting at 1."""
    pages = [
        landed_page(i, 1, page(*records))
        for i, records in enumerate(snapshots, start=1)
    ]
    return build_landed_runs(spark, [run(p["run_id"]) for p in pages], pages)


def evaluate(spark: SparkSession, column_fn, texts: list[str | None]) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = create_local_df(spark, enumerate(texts), "nr int, text string")
    result_col: Column = column_fn(F.col("text"))
    return [result for _, result in sorted(df.select("nr", result_col).collect())]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
