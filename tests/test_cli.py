from pagemirror.cli import main
from pagemirror.sources.fetch import RequestSource
from tests.builders import (
    listing,
    page,
    record,
    response,
    collect_sorted_rows,
    write_export,
)


def test_exit_status_reports_failures(spark, tmp_path, capsys):
    responses = [response(1, 1, page(record("a", title="Dikes")))]
    export = write_export(
        tmp_path / "export", listings=[listing(1)], api_responses=responses
    )
    input_args = [
        f"--listings={export}/listings.parquet",
        f"--replay={export}/api_responses.parquet",
    ]

    def run_cli(*args: str) -> tuple[int, str]:
        status = main([f"--root={tmp_path}/warehouse", "--environment=cli", *args])
        return status, capsys.readouterr().out.strip()

    assert run_cli("ingest", "--run-id=2", *input_args) == (1, "")
    assert run_cli("freshness") == (0, "never")
    assert run_cli("ingest", "--run-id=1", *input_args)[0] == 0
    assert run_cli("freshness")[1].endswith("+00:00")
    assert run_cli("refresh-base", "--target-layer=copy")[0] == 0
    assert collect_sorted_rows(spark.table("cli_copy.projects"), "title") == [
        ("Dikes",)
    ]


def test_replay_does_not_issue_per_page_requests(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(RequestSource, "tries")
    responses = [
        response(1, page_nr, page(record(page_nr), pages=2)) for page_nr in (1, 2, 2)
    ]
    export = write_export(
        tmp_path / "export", listings=[listing(1)], api_responses=responses
    )
    input_args = [
        f"--listings={export}/listings.parquet",
        f"--replay={export}/api_responses.parquet",
    ]
    warehouse_args = [f"--root={tmp_path}/warehouse", "--environment=replayed"]
    assert main([*warehouse_args, "ingest", "--run-id=1", *input_args]) == 0
    assert collect_sorted_rows(spark.table("replayed_base.projects"), "project_id") == [
        ("1",),
        ("2",),
    ]


def test_merges_landed_run_without_calling_api(spark, tmp_path):
    responses = [
        response(1, page_nr, page(record(page_nr, products=[{}]), pages=2))
        for page_nr in (1, 2)
    ]
    export = write_export(
        tmp_path / "export", listings=[listing(1)], api_responses=responses
    )
    replay_arg = f"--replay={export}/api_responses.parquet"

    def run_cli(*args: str) -> int:
        return main([f"--root={tmp_path}/warehouse", "--environment=staged", *args])

    assert run_cli("land", "--run-id=1", replay_arg) == 1
    assert (
        run_cli(
            "list-pages",
            "--run-id=1",
            f"--listings={export}/listings.parquet",
            replay_arg,
        )
        == 0
    )
    assert run_cli("refresh-raw", "--run-id=1", "--delete-absent") == 1
    assert run_cli("land", "--run-id=1", replay_arg) == 0
    assert run_cli("refresh-raw", "--run-id=1", "--delete-absent") == 0
    assert run_cli("refresh-base") == run_cli("refresh-enriched") == 0
    enriched_df = spark.table("staged_enriched.projects")
    assert collect_sorted_rows(enriched_df, "project_id", "n_products") == [
        ("1", 1),
        ("2", 1),
    ]
