"""Test BPE encoding and decoding against the `tokenizers` library."""

import json
import os
from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from pagemirror.llm import queries
from pagemirror.llm.bpe import decode, encode
from pagemirror.llm.vocabulary import Vocabulary, load_vocabulary
from pagemirror.runtime.frames import create_local_df
from tests.llm.corpora import (
    build_edge_case_rows,
    documents,
    kept_clashing_columns,
    random_prose,
    with_clashing_columns,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"

# Fragments that combine into boundary cases for the split, normalisation and special-token rules.
TEXT_FRAGMENTS = [
    *"aaeéÉ́Σİß'!.0²½日😀\x00\x1c\x85\xa0  \n\t      ",
    *"'s 'LL the <|endoftext|> <|ENDOFTEXT|> <|startoftext|> <| </w>".split(),
]


def read_tokenizer_file(name: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text("utf-8")


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_round_trip_matches_reference_on_edge_cases(spark, name):
    rng = Random(0)
    code_points = [cp for cp in range(0x33000) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    texts += ["".join(map(chr, rng.choices(code_points, k=200))) for _ in range(100)]
    texts += [
        unit * n for unit in ("a", "ha", "!", "-", " ") for n in (*range(1, 20), 5001)
    ]
    rows = build_edge_case_rows([*texts, random_prose(rng, 100_000)])
    docs_df = with_clashing_columns(documents(spark, rows))
    actual = encode(docs_df, load_vocabulary(name), round_trip=True).collect()
    reference = Tokenizer.from_str(read_tokenizer_file(name))
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
        assert name == WORD_LEVEL or row.decoded == (row.text or "")
        assert kept_clashing_columns(row)


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_decodes_arbitrary_token_ids(spark, name):
    rng = Random(1)
    sequences = [
        rng.choices(range(limit), k=20) for limit in (256, 49_000) for _ in range(100)
    ]
    sequences += [None, [], [300, None, -1, 10**6, 301]]
    tokens_df = create_local_df(spark, zip(sequences), "token_ids array<int>")
    reference = Tokenizer.from_str(read_tokenizer_file(name))
    for token_ids, decoded in decode(tokens_df, load_vocabulary(name)).collect():
        valid_ids = [i for i in token_ids or [] if i is not None and 0 <= i < 49_000]
        assert decoded == reference.decode(valid_ids, skip_special_tokens=False)


def test_encode_handles_empty_table_and_null_text(spark):
    vocabulary = load_vocabulary(WORD_LEVEL)
    assert encode(documents(spark, []), vocabulary).collect() == []
    assert encode(documents(spark, [(1, None)]), vocabulary, True).collect() == [
        (1, None, [], "")
    ]


def test_rejects_out_of_order_merges():
    config = json.loads(read_tokenizer_file(BYTE_LEVEL))
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="before it is made"):
        Vocabulary(json.dumps(config))


def test_round_trip_matches_reference_on_sample_corpus(spark, sample_export):
    reference = Tokenizer.from_str(read_tokenizer_file(WORD_LEVEL))
    expected = []
    for row in queries.read_table(spark, sample_export).collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (row.doc_id, len(ids), *(sha256(x.encode()).hexdigest() for x in texts))
        )
    assert sorted(queries.token_round_trip(spark, sample_export).collect()) == sorted(
        expected
    )
