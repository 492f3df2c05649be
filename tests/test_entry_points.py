"""Test each exact-result entry point against reference SQL on sample, edge-case and empty data."""

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from itertools import product

import pytest

from pagemirror import queries
from pagemirror.queries import jobs
from pagemirror.queries.sql import build_expected_sql, has_expected_sql
from tests.awkward import write_edge_case_export
from tests.builders import record, write_export
from tests.comparing import assert_matches_sql

ENTRY_POINTS = {
    name: function
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name and has_expected_sql(name)
}
JOBS = [
    name
    for name, function in ENTRY_POINTS.items()
    if function.__module__ == jobs.__name__
]
CASES = [
    *product(ENTRY_POINTS, ["sample", "awkward", "empty"]),
    *product(JOBS, ["unusable_id"]),
]


@pytest.fixture(scope="module")
def exports(sample_export, awkward_export, tmp_path_factory) -> dict[str, str]:
    exports_dir = tmp_path_factory.mktemp("exports")
    return {
        "sample": sample_export,
        "awkward": awkward_export,
        "empty": write_export(exports_dir / "empty"),
        "unusable_id": write_edge_case_export(
            exports_dir / "unusable", seed=2, lasting=[record("none")]
        ),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, exports):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""

    def compare(name: str, export: str) -> None:
        result_df = ENTRY_POINTS[name](spark, exports[export])
        assert_matches_sql(result_df, exports[export], build_expected_sql(name))

    selected = [
        i for i in request.session.items if request.fixturename in i.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {item.name: pool.submit(compare, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, export", CASES)
def test_entry_point_matches_reference_sql(request, comparisons, name, export):
    comparisons[request.node.name].result()
