"""Test page envelope validation. The malformed response bodies are synthetic."""

from pagemirror import Envelope, Layout
from pagemirror.operators.envelopes import validate_responses, parse_envelopes
from pagemirror.runtime.frames import create_local_df
from tests import brute_force
from tests.builders import (
    leader,
    page,
    fuzz_json,
    record,
    response,
    collect_sorted_rows,
    table,
)

VALID_BODY = page(record("1"), pages=2)
SHAPE_ERRORS = {
    VALID_BODY: None,
    f" \n{VALID_BODY}\r\n\t": None,
    page(pages=0): None,
    page(None, "text", 7, pages=-1, indent=2): None,
    '{"extra": 1, "projects": [], "meta": {"x": [], "pages": 2147483647}}': None,
    page(record("1", digits=10**1100), record("2")): None,
    f'{VALID_BODY}],"pagemirror frame end":[]}}}} <html>': "invalid_json",
    None: "invalid_json",
    "": "invalid_json",
    "<html></html>": "invalid_json",
    VALID_BODY[:-1]: "invalid_json",
    VALID_BODY + "}": "invalid_json",
    VALID_BODY + "]}": "invalid_json",
    VALID_BODY + " error": "invalid_json",
    VALID_BODY + VALID_BODY: "invalid_json",
    f"{VALID_BODY},{VALID_BODY}": "invalid_json",
    f'{VALID_BODY}],"value":[{VALID_BODY}': "invalid_json",
    VALID_BODY.replace('"', "'"): "invalid_json",
    page(float("nan")): "invalid_json",
    "null": "projects",
    "7": "projects",
    f"[{VALID_BODY}]": "projects",
    '{"meta": {"pages": 1}}': "projects",
    '{"meta": {"pages": 1}, "projects": "[]"}': "projects",
    '{"meta": {"pages": 1}, "projects": {"projects": []}}': "projects",
    '{"meta": 1, "Projects": []}': "projects",
    '{"projects": []}': "meta",
    '{"projects": [], "meta": "{}"}': "meta",
    '{"meta": [{"pages": 1}], "projects": []}': "meta",
    '{"projects": [], "meta": {}}': "meta.pages",
    **{
        page(pages=count): "meta.pages"
        for count in ("2", 2.0, True, None, 2**31, [2], {"a": 2})
    },
}


def collect_shape_errors(spark, bodies, **options) -> dict:
    pages_df = create_local_df(spark, zip(bodies), "body string")
    return dict(
        parse_envelopes(pages_df, **options).select("body", "shape_error").collect()
    )


def test_reports_first_invalid_field(spark):
    assert collect_shape_errors(spark, SHAPE_ERRORS) == SHAPE_ERRORS


def test_fuzzed_page_errors_match_strict_parser(spark):
    valid_body = '{"x": [1], "projects": [{"a": [true, "b"]}, null], "meta": {"pages": 12, "y": {}}}'
    bodies = fuzz_json(valid_body, 5000)
    assert collect_shape_errors(spark, bodies) == {
        body: brute_force.shape_error(body) for body in bodies
    }


def test_only_valid_pages_yield_page_and_record_counts(spark):
    bodies = [page(record("1", leader(2)), None, pages=3), page(record("1"), pages="3")]
    parsed_df = parse_envelopes(create_local_df(spark, zip(bodies), "body string"))
    assert collect_sorted_rows(parsed_df, "page_count", "n_records") == [
        (None, None),
        (3, 2),
    ]


def test_errors_use_layout_field_names(spark):
    layout = Layout(
        "books", Envelope("items", "paging", "total"), "book", "key", "isbn", fields=()
    )
    expected = {
        '{"items": [], "paging": {"total": 1}}': None,
        '{"items": [], "paging": {}}': "paging.total",
        VALID_BODY: "items",
    }
    assert collect_shape_errors(spark, expected, layout=layout) == expected


def test_status_errors_take_precedence_over_body_validation(spark):
    cases = [(None, None), (400, VALID_BODY), (399, VALID_BODY), (200, "{}")]
    responses = [
        response(1, page_nr, body, status=status)
        for page_nr, (status, body) in enumerate(cases)
    ]
    validated_df = validate_responses(table(spark, "api_responses", responses))
    errors = [
        error
        for _, error in collect_sorted_rows(validated_df, "page_nr", "fetch_error")
    ]
    assert errors == ["network", "http", None, "projects"]
