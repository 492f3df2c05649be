"""Test license template automata against equivalent regexes. Notices and holders are synthetic."""

import re
from collections import Counter
from random import Random

import pytest

from pagemirror.llm import queries
from pagemirror.llm.license_templates import Template
from pagemirror.llm.licenses import scan_licenses
from tests.llm.corpora import (
    build_edge_case_rows,
    documents,
    kept_clashing_columns,
    random_prose,
    with_clashing_columns,
)


def random_template(rng: Random, depth: int = 0) -> tuple[str, str]:
    """Generate template markup over the words a, b and c, and an equivalent regex over letters."""
    parts = []
    for _ in range(rng.randint(0, 2)):
        word = rng.choice("abc")
        min_words = rng.randint(0, 2)
        choices = [
            (word.upper() + ",", word),
            (f'<<var;name="x";words="{min_words},3">>', f".{{{min_words},3}}"),
            (f'<<var;name="x";match="a b|{word}|c c a">>', f"(?:ab|{word}|cca)"),
        ]
        if depth < 2:
            markup, pattern = random_template(rng, depth + 1)
            choices.append(
                (f"<<beginOptional>>{markup}<<endOptional>>", f"(?:{pattern})?")
            )
        parts.append(rng.choice(choices))
    if not depth:
        parts.insert(rng.randint(0, len(parts)), ("b a", "ba"))
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def test_random_templates_match_equivalent_regexes(spark):
    rng = Random(0)
    markups, patterns = zip(*(random_template(rng) for _ in range(60)))
    rows = [
        (i, " ".join(rng.choices("aabbcx", k=rng.randint(0, 14)))) for i in range(120)
    ]
    templates = [Template("any", markup) for markup in markups]
    for row in scan_licenses(documents(spark, rows), templates).collect():
        letters = row.text.replace(" ", "")
        longest_matches = {
            (start, i): end
            for start in range(len(letters))
            for i, pattern in enumerate(patterns)
            for end in range(start, len(letters) + 1)
            if re.fullmatch(pattern, letters[start:end])
        }
        assert [((x.start, x.template), x.end) for x in row.matches] == list(
            longest_matches.items()
        )


def test_labels_license_notices_and_ignores_near_misses(spark, tmp_path):
    mit_grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software"
    )
    cases = {
        mit_grant: (0, None, None, "", "mit"),
        mit_grant.replace("free of charge", "free of doubt"): (0, None, None, "", ""),
        "Released under the MIT License.": (0, None, None, "", "mit"),
        "licensed under the terms of the Apache Licence v 2.0": (
            0,
            None,
            None,
            "",
            "apache-2.0",
        ),
        "Licensed under the Apache License, Version 1.1": (0, None, None, "", ""),
        "Licensed under CC BY-NC 4.0.": (1, 2, 2, "cc-by", "cc-by,cc-by-nc"),
        "Licensed under the GNU General Public License, version 3": (
            1,
            4,
            4,
            "gpl",
            "gpl,gpl-3.0",
        ),
        "ALL rights_reserved cc by cc-by": (
            3,
            0,
            5,
            "cc-by,reserved",
            "cc-by,reserved",
        ),
        "écc by, cc by, cc bye, all rights": (0, None, None, "", ""),
        "reserved": (0, None, None, "", ""),
        None: (0, None, None, "", ""),
    }
    rows = list(enumerate(cases))
    documents(spark, rows).coalesce(1).sort("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(queries.license_labels(spark, str(tmp_path)).collect())
    assert [row[2:7] for row in actual] == list(cases.values())
    assert [row.n_words for row in actual[-4:]] == [7, 7, 1, 0]
    assert all((0 < row.score <= 1) if row.labels else row.score == 0 for row in actual)


def test_handles_edge_case_rows_long_text_and_empty_input(spark):
    long_text = random_prose(Random(1), 300_000) + " CC-BY"
    rows = build_edge_case_rows(["plain words", long_text])
    actual = scan_licenses(with_clashing_columns(documents(spark, rows))).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert row.n_words == len(
            re.findall("[0-9A-Za-z\x80-\U0010ffff]+", row.text or "")
        )
        assert [match.start for match in row.matches] == [300_000] * (
            row.text == long_text
        )
        assert kept_clashing_columns(row)
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<beginOptional>> a <<endOptional>>",
        'a <<var;name="x";match=".+">>',
        "a <<unknown>>",
    ],
)
def test_rejects_invalid_markup(spark, markup):
    with pytest.raises(ValueError, match="^mine"):
        scan_licenses(documents(spark, []), [Template("mine", markup)])
