"""Tests for field extraction, cleansing and type casting."""

import json
from datetime import date
from functools import partial
from random import Random

from pagemirror import PROJECTS, ColumnSpec
from pagemirror.functions.cleansing import cast_or_null, null_placeholder
from pagemirror.functions.json_text import top_level_fields, top_level_types
from pagemirror.functions.words import words
from pagemirror.operators.fields import base_rows, cleanse, extract_fields
from pagemirror.reports import field_quality
from pagemirror.runtime.frames import create_local_df
from tests.brute_force import as_text
from tests.builders import (
    to_compact_json,
    evaluate,
    raw_rows,
    record,
    collect_sorted_rows,
    table,
)


def test_placeholders_become_null(spark):
    texts = [
        "",
        "  ",
        "-",
        "—–",
        " --\n",
        "-\r\n",
        "n/a",
        " N/A ",
        "NA",
        "None",
        "NULL",
        None,
    ]
    assert evaluate(spark, null_placeholder, texts) == [None] * len(texts)


def test_values_resembling_placeholders_are_unchanged(spark):
    texts = [
        " kept ",
        "\t",
        "\n",
        "\xa0",
        "- -",
        "\u2212",
        "N.A.",
        "n/a\n",
        "-\n\n",
        "-5",
        "nan",
    ]
    assert evaluate(spark, null_placeholder, texts) == texts


def test_cleanse_skips_non_string_columns_and_is_idempotent(spark):
    df = create_local_df(spark, [("n/a", " x", 0)], "`a.b` string, c string, n int")
    assert collect_sorted_rows(cleanse(df).toDF("a", "c", "n")) == [(None, " x", 0)]
    assert cleanse(cleanse(df)).collect() == cleanse(df).collect()


def test_cast_or_null_parses_integers(spark):
    valid = {
        "+7": 7,
        "007": 7,
        " -3\t\n": -3,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "10000.50",
        "10.0",
        "1e3",
        "1,000",
        "2147483648",
        "abc",
        "+",
        "٣",
        "\x017",
        None,
    ]
    as_int = partial(cast_or_null, dtype="int")
    assert evaluate(spark, as_int, list(valid)) == list(valid.values())
    assert evaluate(spark, as_int, invalid) == [None] * len(invalid)


def test_cast_or_null_parses_dates(spark):
    valid = {
        "2020": date(2020, 1, 1),
        " 2020-3 ": date(2020, 3, 1),
        "2020-02-29": date(2020, 2, 29),
        "2020-3-5T23:59:00-08:00": date(2020, 3, 5),
        "2020-03-05 or so": date(2020, 3, 5),
    }
    out_of_range = ["2021-02-29", "2020-13-45"]
    invalid = [*out_of_range, "05-03-2020", "2020/03/05", "2020-03 x", "76272", None]
    as_date = partial(cast_or_null, dtype="date")
    assert evaluate(spark, as_date, list(valid)) == list(valid.values())
    assert evaluate(spark, as_date, invalid) == [None] * len(invalid)


def test_extracts_fields_by_json_path(spark):
    text = to_compact_json(
        {
            "a": "x",
            "A": 1.5,
            "n": None,
            "s": '{"b": 1}',
            "o": {"b": [None, "null", {"c": True}]},
        }
    )
    expected = {
        "$.a": "x",
        "$.A": "1.5",
        "$.n": None,
        "$.missing": None,
        "$.s.b": None,
        "$.o.b[0]": None,
        "$.o.b[1]": "null",
        "$.o.b[2]": '{"c":true}',
        "$.o.b[2].c": "true",
        "$.o.b.c": None,
        "$.o.b[99999999999999999999]": None,
        "$[0]": None,
        "$['a']": "x",
    }
    specs = [ColumnSpec(path, f"c{i}") for i, path in enumerate(expected)]
    extracted_df = extract_fields(
        create_local_df(spark, [[text]], "doc string"), "doc", specs
    ).drop("doc")
    assert dict(zip(expected, extracted_df.first())) == expected


def test_extracts_arrays_as_typed_values_and_strings_at_any_depth(spark):
    text = '{"tags": [1, 2], "inner": {"people": {"name": "A"}}}'
    specs = [
        ColumnSpec("$.tags", "tags", "array<int>"),
        ColumnSpec("$.tags[1]", "second_tag"),
        ColumnSpec("$.inner.people", "people", "array<struct<name: string>>"),
    ]
    row = extract_fields(
        create_local_df(spark, [[text]], "doc string"), "doc", specs
    ).first()
    assert (row.tags, row.second_tag, row.people) == ([1, 2], "2", [("A",)])


def test_invalid_values_become_null_without_affecting_rest_of_row(spark):
    raw_df = raw_rows(
        spark,
        record(
            "1",
            title="n/a",
            reporting_year="abc",
            start_date="2020-01-02",
            award_amount=1.5,
        ),
    )
    layout = PROJECTS.only("title", "reporting_year", "start_date", "award_amount")
    typed_df = base_rows(raw_df, layout)
    assert collect_sorted_rows(typed_df, *layout.field_names) == [
        (None, None, date(2020, 1, 2), None)
    ]


def test_cast_failures_exclude_placeholders_and_warn_once_per_column(spark, caplog):
    amounts = ["10.50", "10.50", "n/a", None, 3]
    raw_df = raw_rows(
        spark, *(record(i, award_amount=amount) for i, amount in enumerate(amounts))
    )
    assert collect_sorted_rows(field_quality.cast_failures(raw_df)) == [
        ("award_amount", "int", 2)
    ]
    assert caplog.messages == [
        "award_amount: 2 values are no valid int and become null"
    ]


def test_spelling_variants_map_to_most_frequent_spelling_per_column(spark):
    canonical, decomposed = "Co\xf6p", "Coo\u0308p"
    names = [canonical] * 3 + [decomposed] * 2 + [" coop ", "Co-op", None]
    df = create_local_df(
        spark, [(name, "COOP") for name in names], "a string, b string"
    )
    assert collect_sorted_rows(
        field_quality.find_spelling_variants(df, ["a", "b"])
    ) == [
        ("a", " coop ", 1, canonical),
        ("a", decomposed, 2, canonical),
    ]


def test_invalid_specs_are_logged_and_skipped(spark, caplog):
    specs = [
        {"alias": "fine", "json_path": "$.a[0].b", "dtype": "date"},
        {"alias": "wildcard", "json_path": "$.a[*]", "dtype": "int"},
        {"alias": "money", "json_path": "$.a", "dtype": "decimal"},
    ]
    valid_specs = field_quality.collect_valid_specs(table(spark, "column_specs", specs))
    assert valid_specs == [ColumnSpec("$.a[0].b", "fine", "date")]
    assert [message.split()[1] for message in caplog.messages] == ["wildcard", "money"]


def test_json_types_are_inferred_from_literal_syntax(spark):
    text = (
        r'{"a\"": "7", "b" : 7, "c": 7.0, "d": 1e400,'
        r' "e": "\\", "f": ["x", ":"], "g": "{", "h": {}}'
    )
    json_types = [
        "string",
        "integer",
        "number",
        "number",
        "string",
        "array",
        "string",
        "object",
    ]
    assert evaluate(spark, top_level_types, [text]) == [
        dict(zip(['a"', *"bcdefgh"], json_types))
    ]


def test_parsing_random_records_matches_strict_json_parser(spark):
    rng = Random(0)

    def random_string() -> str:
        return "".join(rng.choices('a1":\\ {[,\né', k=rng.randrange(4)))

    def random_value(depth: int) -> object:
        if depth and rng.random() < 0.4:
            items = [random_value(depth - 1) for _ in range(rng.randrange(3))]
            return rng.choice([items, {random_string(): item for item in items}])
        return rng.choice(
            [random_string(), random_string(), None, True, -7, 10**25, 12.5]
        )

    records = [
        {random_string(): random_value(3) for _ in range(4)} for _ in range(1000)
    ]
    texts = [json.dumps(fields, indent=rng.choice([None, 1])) for fields in records]
    json_types = {str: "string", int: "integer", float: "number", bool: "boolean"}
    json_types |= {list: "array", dict: "object", type(None): "null"}
    assert evaluate(spark, top_level_types, texts) == [
        {name: json_types[type(field)] for name, field in fields.items()}
        for fields in records
    ]
    assert evaluate(spark, top_level_fields, texts) == [
        {name: as_text(field) for name, field in fields.items()} for fields in records
    ]


def test_large_json_documents_are_fully_parsed(spark):
    text = to_compact_json({"long": 'a "quoted" word\n' * 200_000, "last": None})
    assert evaluate(spark, top_level_types, [text]) == [
        {"long": "string", "last": "null"}
    ]


def test_extracts_string_exceeding_default_parser_limit(spark):
    lengths_df = spark.range(21_000_000, 21_000_001)
    large_doc_df = lengths_df.selectExpr(
        "to_json(named_struct('a', repeat('x', int(id)))) AS doc"
    )
    extracted_df = extract_fields(large_doc_df, "doc", [ColumnSpec("$.a", "a")])
    assert extracted_df.selectExpr("length(a)").first()[0] == 21_000_000


def test_tokenizer_splits_on_non_letters(spark):
    assert evaluate(spark, words, ["Één e-mail, 2x МИР_e", " 12 ", None]) == [
        ["één", "e", "mail", "x", "мир", "e"],
        [],
        [],
    ]
