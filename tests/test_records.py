"""Tests for splitting pages into records and deriving their keys. Malformed inputs are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from pagemirror import ColumnSpec, Envelope, Layout
from pagemirror.operators.fields import base_rows
from pagemirror.operators.records import (
    explode_members,
    extract_keyed_records,
    split_records,
    with_record_key,
)
from pagemirror.runtime.frames import create_local_df
from tests import brute_force
from tests.builders import (
    leader,
    md5,
    member,
    page,
    fuzz_json,
    raw_rows,
    record,
    collect_sorted_rows,
)


def create_pages_df(spark, *bodies):
    return create_local_df(spark, zip(bodies), "body string")


def compute_project_keys(spark, *records) -> list[str]:
    keyed_df = extract_keyed_records(create_pages_df(spark, page(*records)))
    return [key for _, key in collect_sorted_rows(keyed_df, "record_nr", "project_key")]


def test_records_are_numbered_compacted_and_hashed(spark):
    body = page(
        {"b": "é\n", "a": [1, 12.5]}, '{"kept":  "as is"}', None, "text", indent=2
    )
    payloads = ['{"b":"é\\n","a":[1,12.5]}', '{"kept":  "as is"}', None, "text"]
    expected = [
        (i, payload, payload and md5(payload))
        for i, payload in enumerate(payloads, start=1)
    ]
    records_df = split_records(create_pages_df(spark, body))
    assert (
        collect_sorted_rows(records_df, "record_nr", "project", "row_hash") == expected
    )


def test_empty_and_invalid_pages_emit_rows_only_with_keep_empty(spark):
    pages_df = create_pages_df(spark, page(), "{")
    assert split_records(pages_df).count() == 0
    records_df = split_records(pages_df, keep_empty=True)
    assert collect_sorted_rows(records_df, "record_nr", "shape_error") == [
        (None, None),
        (None, "invalid_json"),
    ]


def test_composite_key_derivation(spark):
    cases = [
        (record("007", leader(5, 6), funding_scheme_id=111), "007|111|5|6"),
        (record(42), "42|||"),
        (record("a|b ", funding_scheme_id="-"), "a|b |-||"),
        (record("lowest", leader(10, 1), leader(9, 3), leader(9, 2)), "lowest||9|2"),
        (record("quoted", leader(1, 1), leader("5", 8)), "quoted|||8"),
        (record("case", member(1, 1, "project leader")), "case|||"),
        (record("padded", member(2, 2, "Project leader ")), "padded|||"),
        (record("lone", project_members=leader(1, 2)), "lone||1|2"),
        (record("encoded", project_members=json.dumps([leader(1, 2)])), "encoded||1|2"),
        (record("gap", None, leader(2**63 - 1)), f"gap||{2**63 - 1}|"),
        (record("number", leader(1, 2), 7), "number|||"),
        ({"Project_ID": "case"}, "|||"),
        ('{"project_id": "cut', "|||"),
        (None, "|||"),
    ]
    records, expected_keys = zip(*cases)
    assert compute_project_keys(spark, *records) == list(expected_keys)


def test_fuzzed_record_keys_match_strict_parser(spark):
    seed_record = record(
        "a", leader(12, [3]), None, leader("4", 5), funding_scheme_id=77
    )
    payloads = fuzz_json(json.dumps(seed_record), 10_000)

    def compute_expected_key(payload: str) -> str:
        parsed = brute_force.strict_loads(payload)
        return brute_force.raw_row(parsed if isinstance(parsed, dict) else {})[
            "project_key"
        ]

    keyed_df = with_record_key(create_local_df(spark, zip(payloads), "project string"))
    assert dict(collect_sorted_rows(keyed_df, "project", "project_key")) == {
        p: compute_expected_key(p) for p in payloads
    }


ids = (
    st.none()
    | st.integers(-2, 11)
    | st.sampled_from(["3", 2**63, 1.5, True, [1], {"role": "x"}])
)
roles = st.sampled_from(["Project leader", "Project leader", "Advisor", None, 1])
member_lists = st.lists(st.none() | st.builds(member, ids, ids, roles), max_size=5)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(member_lists, min_size=10, max_size=30))
def test_key_is_independent_of_member_order(spark, teams):
    expected = [
        brute_force.raw_row(record("1", *members))["project_key"] for members in teams
    ]
    records = [record("1", *members[::step]) for step in (1, -1) for members in teams]
    assert compute_project_keys(spark, *records) == expected * 2


def test_explode_members_preserves_positions_and_duplicates(spark):
    raw_df = raw_rows(
        spark, record("1", leader(4, 5), None, member("6", 7, role=None), leader(4, 5))
    )
    assert collect_sorted_rows(explode_members(raw_df).drop("project_key")) == [
        (1, "Project leader", 4, 5, True),
        (3, None, None, 7, False),
        (4, "Project leader", 4, 5, True),
    ]


def test_record_extraction_supports_custom_layout(spark):
    books_layout = Layout(
        table="books",
        envelope=Envelope("items", "paging", "total"),
        text_column="book",
        key_column="book_key",
        id_field="isbn",
        key_fields=("edition",),
        key_separator="/",
        fields=(ColumnSpec("$.price.net", "price", "double"),),
    )
    items = [
        {"isbn": "1", "edition": 2, "price": {"net": 9.5}},
        {"isbn": "3", "edition": "-"},
    ]
    keyed_df = extract_keyed_records(
        create_pages_df(spark, json.dumps({"items": items, "paging": {"total": 1}})),
        books_layout,
    )
    assert collect_sorted_rows(base_rows(keyed_df, books_layout)) == [
        ("1", "1/2", "2", 9.5),
        ("3", "3/-", None, None),
    ]
