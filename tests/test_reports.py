"""Test reports on small inputs against hand-computed results: ties, null groups and boundaries."""

from datetime import date, timedelta

import pytest

from pagemirror.queries import (
    fields,
    funding,
    history,
    jobs,
    keys,
    merges,
    network,
    pages,
)
from tests.builders import (
    START,
    to_compact_json,
    landed_page,
    leader,
    listing,
    md5,
    member,
    page,
    raw_rows,
    record,
    response,
    collect_sorted_rows,
    run,
    write_export,
)

MAX_INT = 2**31 - 1
MINUTES_PER_WEEK = 7 * 24 * 60


@pytest.fixture
def stored(spark):
    """Return a function that converts records to raw table rows, as dicts."""
    return lambda *records: [
        row.asDict() for row in raw_rows(spark, *records).collect()
    ]


@pytest.fixture
def report(spark, tmp_path, stored):
    """Return a function that runs an entry point on an export with `records` in its raw table."""

    def run_report(entry_point, *records, **tables) -> list[tuple]:
        tables = {"raw_projects": stored(*records), "listings": [listing(1)], **tables}
        return collect_sorted_rows(entry_point(spark, write_export(tmp_path, **tables)))

    return run_report


def snapshots(*records_per_run: list[dict]) -> dict[str, list[dict]]:
    """Build tables for single-page prod runs numbered from 1. An empty run is not accepted."""
    landed_pages = [
        landed_page(run_id, 1, page(*records))
        for run_id, records in enumerate(records_per_run, 1)
    ]
    return {
        "landed_pages": landed_pages,
        "job_runs": [vars(run(row["run_id"])) for row in landed_pages],
    }


def award(project_id, amount, *members, scheme=None, year=None, **extra_fields) -> dict:
    award_fields = {
        "award_amount": amount,
        "funding_scheme_id": scheme,
        "reporting_year": year,
    }
    return record(project_id, *members, **award_fields, **extra_fields)


def test_awards_by_department_year(report):
    assert report(
        funding.awards_by_department_year,
        award("a", MAX_INT, scheme=1, year=2020, department="Soil"),
        award("a", MAX_INT, scheme=2, year="2020", department="Soil"),
        award("b", None, year=2020, department="soil"),
        award("c", -5, year="2019/2020", department="n/a"),
        award("d", 0),
    ) == [
        (None, None, 2, 2, -5),
        ("Soil", 2020, 2, 2, 2 * MAX_INT),
        ("soil", 2020, 1, 0, None),
    ]


def test_awards_rollup(report):
    assert report(
        funding.awards_rollup,
        award("a", 10, leader(1), department="Soil", sub_department="Clay"),
        award("b", 15, leader(1), department="Soil", sub_department="Clay"),
        award("c", 100, leader(1), department="Soil"),
        award("d", None, leader(2)),
        award("e", None),
    ) == [
        (0, None, None, 5, 2, 125, 15.0),
        (1, None, None, 2, 1, None, None),
        (1, "Soil", None, 3, 1, 125, 15.0),
        (2, None, None, 2, 1, None, None),
        (2, "Soil", None, 1, 1, 100, 100.0),
        (2, "Soil", "Clay", 2, 1, 25, 12.5),
    ]


def test_top_awards_per_scheme(report):
    tied_awards = [award(project_id, 5, scheme=1) for project_id in "kjihgfedcBa"]
    other_awards = [
        award("z", 6, scheme=1),
        award("y", None, scheme=1),
        award("x", 9, scheme="-"),
    ]
    actual = report(
        funding.top_awards_per_scheme,
        *tied_awards,
        *other_awards,
        award("w", -1, scheme="01"),
    )
    assert actual == [
        ("01", 1, "w|01||", None, -1),
        ("1", 1, "z|1||", None, 6),
        *(
            ("1", rank, f"{project_id}|1||", None, 5)
            for rank, project_id in enumerate("Bacdefghi", start=2)
        ),
    ]


def test_scheme_funding_trend(report):
    assert report(
        funding.scheme_funding_trend,
        award("a", 30, scheme=1, year=2018),
        award("b", 10, year=2018),
        award("c", 20, scheme=1, year=2019),
        award("d", None, scheme=1, year=2019),
        award("e", None, scheme=1, year=2021),
        award("f", 99, scheme=1),
    ) == [
        (None, 2018, 1, 10, None, 10, 0.25),
        ("1", 2018, 1, 30, None, 30, 0.75),
        ("1", 2019, 2, 20, -10, 50, 1.0),
        ("1", 2021, 1, 0, None, 50, None),
    ]


def test_funding_by_keyword(report):
    assert report(
        funding.funding_by_keyword,
        award(
            "a", 10, year=2020, title="Sea", summary_nl="SEA-zeeën", summary_en="sea2"
        ),
        award("b", None, year=2020, title="sea"),
        award("c", None, title="Sea", summary_en="n/a"),
    ) == [("sea", None, 1, 0), ("sea", 2020, 2, 10), ("zeeën", 2020, 1, 10)]


def test_keyword_lowercasing_ignores_turkish_locale(spark, report):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        actual = report(funding.funding_by_keyword, award("a", 1, title="INDIA É"))
    finally:
        locale.setDefault(original_locale)
    assert [row[0] for row in actual] == ["india", "é"]


def test_implausible_values(report):
    amounts = {
        "a": 4,
        "b": 5,
        "c": 100,
        "d": 101,
        "e": 2000,
        "f": 2001,
        "g": 0,
        "h": None,
    }
    assert report(
        funding.implausible_values,
        *(award(project_id, amount) for project_id, amount in amounts.items()),
        award("i", 10**6, scheme=1, start_date="2020-01-02", end_date="2020-01-01"),
        award("j", None, scheme=1, start_date="2020-01-02", end_date="2020-01-02"),
    ) == [
        ("a|||", "amount_outlier", 100),
        ("f|||", "amount_outlier", 100),
        ("g|||", "amount_not_positive", None),
        ("i|1||", "ends_before_start", None),
    ]


TEAMS = (
    award(
        "a",
        90,
        leader(1, 7),
        member(1, 8),
        member(2, 7),
        leader(3, 9),
        start_date="2020-05-01",
    ),
    award("b", None, member(1, 7), member(None, 8), start_date="2019"),
    award("c", 50, member(4)),
)


def test_organisation_funding(report):
    actual = report(network.organisation_funding, *TEAMS)
    assert actual == [(7, 2, 1, 2, 30.0), (8, 2, 0, 1, 30.0), (9, 1, 1, 1, 30.0)]


def test_member_portfolio(report):
    may_first = date(2020, 5, 1)
    assert report(network.member_portfolio, *TEAMS) == [
        (1, 2, 1, 2, 90, date(2019, 1, 1), may_first),
        (2, 1, 0, 1, 90, may_first, may_first),
        (3, 1, 1, 1, 90, may_first, may_first),
        (4, 1, 0, 0, 50, None, None),
    ]


def test_refresh_enriched(report):
    actual = report(
        jobs.refresh_enriched,
        {
            **TEAMS[0],
            "end_date": "2020-05-01",
            "products": [{}, {}, {"a": 1}, "{}", [], None],
        },
        {**TEAMS[1], "end_date": "2018-12-31", "products": "[{}]", "Products": [{}]},
        record("c", start_date="2020-02", end_date="2020-03", products={"a": 1}),
    )
    assert [row[-4:] for row in actual] == [
        (1, 3, 3, 3),
        (None, 1, 2, 0),
        (30, 0, 0, 0),
    ]


def test_field_changes(report):
    old = award("a", "007", title="-", start_date="2020", department="Soil")
    reformatted = award(
        "a", 7, title="n/a", start_date="2020-01-01", department="Soil", extra=1
    )
    new = award("a", 8, title="Dikes", start_date="2020-02")
    tables = snapshots([old], [reformatted], [], [new], [record("b")], [old])
    assert report(history.field_changes, **tables) == [
        (4, "a|||", "award_amount", "7", "8"),
        (4, "a|||", "department", "Soil", None),
        (4, "a|||", "start_date", "2020-01-01", "2020-02-01"),
        (4, "a|||", "title", None, "Dikes"),
    ]


def test_returning_records(report):
    a = record("a")
    updated_a = record("a", title="New")
    b = record("b")
    tables = snapshots([a, b], [b], [], [a, b], [b], [b], [updated_a, b])
    actual = report(history.returning_records, **tables)
    assert actual == [("a|||", 4, 1, 1, False), ("a|||", 7, 4, 2, True)]


def test_schema_drift(report):
    tables = snapshots(
        [record(1, x=1), record(2, x=None)], [record(1, x="1"), record(2, X=1.0)]
    )
    assert report(history.schema_drift, **tables) == [
        (1, "project_id", "integer", 2, None, "first"),
        (1, "x", "integer", 1, None, "first"),
        (1, "x", "null", 1, None, "first"),
        (2, "X", "number", 1, 0, "new"),
        (2, "project_id", "integer", 2, 2, "kept"),
        (2, "x", "integer", 0, 1, "gone"),
        (2, "x", "null", 0, 1, "gone"),
        (2, "x", "string", 1, 0, "new"),
    ]


def test_award_restatements(report):
    before = [
        award("moved", 10, department="Soil"),
        award("gone", 3),
        award("raised", None),
    ]
    after = [award("moved", 10, department="Sea"), award("new", 20), award("raised", 4)]
    assert report(history.award_restatements, **snapshots(before, after)) == [
        (2, None, 3, 20, 3, 4, 24),
        (2, "Sea", 0, 0, 0, 10, 10),
        (2, "Soil", 10, 0, 0, -10, 0),
    ]


def test_rekeyed_projects(report):
    unchanged = record("a", leader(9))
    before = [unchanged, record("a", leader(1, 5)), record("b"), record("split")]
    after = [unchanged, record("a", leader(2, 5)), record("b", funding_scheme_id=3)]
    after += [record("split", leader(1)), record("split", leader(2))]
    assert report(history.rekeyed_projects, **snapshots(before, after)) == [
        (2, "a", "a||1|5", "a||2|5", False, True, False),
        (2, "b", "b|||", "b|3||", True, False, False),
    ]


def test_environment_diff(report):
    stage_records = [
        award("same", "5", title="-"),
        award("differs", 1, title="A"),
        record("s"),
    ]
    prod_records = [
        award("same", 5, extra=1),
        award("differs", None, title="a"),
        record("p"),
    ]
    tables = {
        **snapshots(stage_records, prod_records),
        "job_runs": [vars(run(1, "stage")), vars(run(2))],
    }
    assert report(history.environment_diff, **tables) == [
        ("differs|||", "values", "award_amount,title"),
        ("p|||", "only_prod", None),
        ("s|||", "only_stage", None),
    ]


def test_merge_dry_run(report):
    a, b, c, d = map(record, "abcd")
    tables = snapshots([a, a, b, record("b", title="Other"), record(None)], [])
    actual = report(merges.merge_dry_run, a, b, c, d, **tables)
    assert actual == [(1, 1, 1, 1, 2, 0.5), (2, 0, 0, 0, 4, 1.0)]


def test_column_profile(report):
    amounts = ["007", 7, "7.5", " none ", None]
    titles = ["Sea", "sea", "😀😀😀😀", "—", "sea"]
    records = [award(i, amount, title=titles[i]) for i, amount in enumerate(amounts)]
    profiles = {row[0]: row[1:] for row in report(fields.column_profile, *records)}
    assert profiles.pop("award_amount") == (1, 1, 1, 2, 1, 6)
    assert profiles.pop("title") == (0, 1, 0, 4, 3, 4)
    assert list(profiles.values()) == [(5, 0, 0, 0, 0, None)] * 7


def test_cast_rejects(report):
    assert report(
        fields.cast_rejects,
        award("a", "1,000", year="n/a", end_date="2021-02-29"),
        award("B", "1,000", end_date="2020-02-29"),
        award("c", MAX_INT + 1),
        award("d", MAX_INT, year="1,000 "),
    ) == [
        ("award_amount", "1,000", 2, "B|||"),
        ("award_amount", "2147483648", 1, "c|||"),
        ("end_date", "2021-02-29", 1, "a|||"),
        ("reporting_year", "1,000 ", 1, "d|||"),
    ]


def test_suggest_column_specs(report):
    specs = [
        {"alias": path, "json_path": f"$.{path}", "dtype": "int"}
        for path in ("x", "call.nr")
    ]
    assert report(
        fields.suggest_column_specs,
        record("a", leader(1), x=1, X=None, call={"nr": 1}, year="2020", day="2020"),
        record("b", funding_scheme_id=1, X="-", year=7, day="2020-03-05"),
        column_specs=specs,
    ) == [
        ("X", 2, 0, 0, 0, "string"),
        ("call", 1, 1, 0, 0, "string"),
        ("day", 2, 2, 1, 2, "date"),
        ("year", 2, 2, 2, 1, "int"),
    ]


def test_project_id_collisions(report):
    assert report(
        keys.project_id_collisions,
        record("1", leader(5), funding_scheme_id="-", title="Sea"),
        record("1", leader(5), funding_scheme_id=2, title="n/a"),
        record("1", title="sea"),
        record("01"),
        record("1 "),
    ) == [("1", 3, 2, 1, 0, 2)]


def test_key_part_uniqueness(report):
    records = [
        record("a", leader(1)),
        record("a", leader(2)),
        record("b", funding_scheme_id=""),
    ]
    key_stats = {row[0]: row[1:] for row in report(keys.key_part_uniqueness, *records)}
    assert len(key_stats) == 15
    assert (
        key_stats["project_id"]
        == key_stats["project_id+funding_scheme_id"]
        == (2, 1, 2, 2)
    )
    assert key_stats["funding_scheme_id+leader_organisation_id"] == (1, 1, 3, 3)
    assert key_stats["leader_member_id"] == (3, 0, 0, 1)


def test_raw_integrity_audit(report, stored):
    records = record("a"), record("b"), record("c", leader(2), leader(1))
    valid_row, reformatted_row, wrong_leader_row = sorted(
        stored(*records), key=lambda row: row["project_id"]
    )
    reformatted_row |= {"project": '{"project_id": "b"}', "funding_scheme_id": ""}
    wrong_leader_row |= {"leader_member_id": "2", "project_key": "c||2|"}
    assert report(
        keys.raw_integrity_audit,
        raw_projects=[valid_row, reformatted_row, wrong_leader_row],
    ) == [
        ("b|||", "funding_scheme_id", "", None),
        (
            "b|||",
            "row_hash",
            md5(to_compact_json(records[1])),
            md5(reformatted_row["project"]),
        ),
        ("c||2|", "leader_member_id", "2", "1"),
        ("c||2|", "project_key", "c||2|", "c||1|"),
    ]


def test_page_count_drift(report):
    page_counts = {1: "3", 2: 4, 3: 4, 4: 3, 9: 5}
    drifting_pages = [
        landed_page(1, page_nr, page(pages=n), minute=-page_nr)
        for page_nr, n in page_counts.items()
    ]
    stable_pages = [
        landed_page(2, 1, page(pages=2)),
        landed_page(2, 2, page(pages=None)),
    ]
    assert report(
        pages.page_count_drift, landed_pages=drifting_pages + stable_pages
    ) == [(1, 1, 4, 3, 5, 2, 4)]


def test_fetch_reliability(report):
    timed_responses = [
        {**response(1, i, page()), "elapsed_ms": i} for i in range(1, 21)
    ]
    timed_responses[0] |= {"http_status": 400}
    timed_responses[1] |= {"http_status": 399}
    timed_responses[2] |= {"body": "<html>", "attempt": 2}
    responses = [
        *timed_responses,
        timed_responses[19],
        response(1, 21, None, status=None),
        response(2, 1, None, status=None),
    ]
    assert report(pages.fetch_reliability, api_responses=responses) == [
        (1, "host1.example", 21, 1, 1, 1, 1, 18, 10, 19),
        (2, "host1.example", 1, 0, 1, 0, 0, 0, None, None),
    ]


def test_landing_delays(report):
    delay_minutes = [1, 60, 61, MINUTES_PER_WEEK, MINUTES_PER_WEEK + 1]
    landed_pages = [
        landed_page(1, i, "", minute=MINUTES_PER_WEEK + delay)
        for i, delay in enumerate(delay_minutes)
    ]
    landed_pages += [
        landed_page(2, 1, "", minute=9 * MINUTES_PER_WEEK),
        landed_page(7, 1, ""),
    ]
    runs = [vars(run(1)), {**vars(run(2)), "ended_at": None}]
    last_landed_at = START + timedelta(weeks=2, minutes=1)
    week_seconds = MINUTES_PER_WEEK * 60
    assert report(pages.landing_delays, landed_pages=landed_pages, job_runs=runs) == [
        (1, "host1.example", 5, 3, 1, last_landed_at, 61 * 60, week_seconds + 60),
        (
            2,
            "host1.example",
            1,
            0,
            0,
            START + timedelta(weeks=9),
            7 * week_seconds,
            7 * week_seconds,
        ),
    ]


def test_skipped_records(report):
    a, b = record("a"), record("b")
    bodies = {
        (1, 1): page(a, b, pages=2, count=4),
        (1, 2): page(b, pages=2, count=2),
        (2, 1): page(a, b, count=2),
        (3, 1): page(a, pages=2, count=4),
        (4, 1): page(count="1"),
        (5, 1): page(a),
        (6, 1): page(a, count=9),
    }
    landed_pages = [landed_page(*page_key, body) for page_key, body in bodies.items()]
    runs = [*(vars(run(run_id)) for run_id in range(1, 6)), vars(run(6, last_n=1))]
    actual = report(pages.skipped_records, landed_pages=landed_pages, job_runs=runs)
    assert actual == [(1, 1, 4, 3, 2, 2), (4, 1, 1, 0, 0, 1)]


def test_resumed_run_audit(report):
    first_page = page(record("a"), record("b"), pages=2, count=4)
    partial_page = page(record("d"), pages=2)
    full_page = page(record("c"), record("d"), pages=2)
    assert report(
        pages.resumed_run_audit,
        job_runs=[
            vars(run(4)),
            *({**vars(run(run_id)), "ended_at": None} for run_id in (1, 2, 3)),
        ],
        landed_pages=[landed_page(run_id, 1, first_page) for run_id in (1, 2, 3, 4)],
        resumed_pages=[
            landed_page(1, 2, partial_page),
            landed_page(2, 2, full_page),
            landed_page(2, 1, "{"),
        ],
    ) == [
        (1, "prod", 2, 3, "accepted", 1, 1, False),
        (2, "prod", 2, 4, "accepted", 0, 0, True),
        (3, "prod", 1, 2, "incomplete", 0, 0, False),
    ]
