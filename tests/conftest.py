import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from pagemirror.runtime.paths import StoragePath
from pagemirror.session import local_session
from pagemirror.sources.warehouse import create_sandbox
from tests.awkward import write_edge_case_export


@pytest.fixture(scope="session")
def spark():
    """Create a session with few partitions (tables are tiny) and one task retry, like a cluster."""
    settings = {
        "spark.master": "local[8, 2]",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
    }
    return local_session(cores=8, settings=settings)


@pytest.fixture(scope="session")
def sample_export() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def folder(spark, tmp_path) -> StoragePath:
    return StoragePath(spark, tmp_path / "storage")


@pytest.fixture
def warehouse(spark, folder):
    return create_sandbox(spark, folder)


@pytest.fixture
def prod(warehouse):
    return warehouse.environment("prod")


@pytest.fixture
def written_plans(capsys, monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame that the test writes to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
