"""Test spot signatures and clustering against Python sets and brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random
from unicodedata import category

import pytest
from pyspark.sql import functions as F

from pagemirror.llm.spotsigs import (
    COMMON_WORDS,
    fingerprint,
    pruned_jaccard,
    cluster_by_spot_signatures,
    spot_signatures,
)
from pagemirror.runtime.frames import create_local_df
from tests import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    build_edge_case_rows,
    documents,
    random_prose,
    with_clashing_columns,
)


def signatures(text, chain_length=4, distance=1) -> set:
    words = "".join(
        x if category(x)[0] in "LMN" else " " for x in (text or "").lower()
    ).split()

    def build_chain(next_words):
        return tuple(next_words[distance - 1 :: distance][:chain_length])

    spot_sigs, next_words = set(), []
    for word in reversed(words):
        if word not in COMMON_WORDS:
            next_words = [word, *next_words[: chain_length * distance]]
        elif next_words:
            spot_sigs.add((word, *build_chain(next_words)))
    if len(spot_sigs) * (chain_length + 1) > len(words) / 4:
        return spot_sigs
    return {(x, *build_chain(words[pos + 1 :])) for pos, x in enumerate(words)} or {
        text or ""
    }


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def random_sentence(rng: Random, n_words: int) -> list[str]:
    return [
        rng.choice(["the", "Of", word, word, word])
        for word in random_prose(rng, n_words).split()
    ]


def random_near_duplicates(rng: Random) -> list[str]:
    """Generate groups of near-duplicates by random edits and truncation, many sharing a footer."""
    texts, footer = [], random_sentence(rng, 12)
    for n_words in (8, 30, 60, 100, 100, 150):
        variants = [random_sentence(rng, n_words) + footer]
        for _ in range(25):
            words = rng.choice(variants)[rng.choice([0, 0, n_words // 8]) :]
            pos = rng.randrange(len(words))
            variants.append([*words[:pos], random_prose(rng, 1), *words[pos + 1 :]])
        texts += map(" ".join, variants)
    return texts


@pytest.mark.parametrize("chain_length, distance", [(4, 1), (2, 3)])
def test_similarities_match_reference_signatures(spark, chain_length, distance):
    rng = Random(0)
    texts = [
        *random_near_duplicates(rng),
        *EDGE_CASE_TEXTS,
        "the of",
        "x | y | z",
        " ".join(random_sentence(rng, 50_000)),
    ]
    pairs_df = create_local_df(
        spark, zip(texts * 2, texts[1:] + texts[:1] + texts), "a string, b string"
    )
    a, b = (
        spot_signatures(F.col(x), COMMON_WORDS, chain_length, distance) for x in "ab"
    )
    result_df = pairs_df.select(
        "*", F.size(a), pruned_jaccard(a, b), fingerprint(a) == fingerprint(b)
    )
    for *text_pair, size, similarity, same_fingerprint in result_df.collect():
        sigs_a, sigs_b = (
            signatures(text, chain_length, distance) for text in text_pair
        )
        assert (size, same_fingerprint) == (len(sigs_a), sigs_a == sigs_b)
        assert similarity == pytest.approx(jaccard(sigs_a, sigs_b))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_prunes_pairs_with_size_ratio_below_threshold(spark):
    small = F.sequence(F.lit(1), F.lit(4))
    large = F.sequence(F.lit(1), F.lit(5))
    result_df = spark.range(1).select(
        *(pruned_jaccard(small, large, threshold) for threshold in (0.8, 0.81))
    )
    assert tuple(result_df.first()) == (0.8, 0)


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_clusters_match_brute_force_components(spark, threshold):
    rows = build_edge_case_rows(random_near_duplicates(Random(1)))
    sigs = {row: signatures(row[1]) for row in rows if row[0] is not None}
    edges = [
        {a, b}
        for a, b in combinations(sigs, 2)
        if jaccard(sigs[a], sigs[b]) >= threshold
    ]
    component_ids = {}
    for component in brute_force.components([*edges, *({row} for row in sigs)]):
        component_ids |= dict.fromkeys(
            component, min(doc_id for doc_id, _ in component)
        )
    actual = cluster_by_spot_signatures(
        with_clashing_columns(documents(spark, rows)), threshold
    ).collect()
    expected = Counter((row[0], component_ids.get(row)) for row in rows)
    assert Counter((row.doc_id, row.component_id) for row in actual) == expected


def test_shared_footer_does_not_cluster_texts_without_other_spot_signatures(spark):
    rng, footer = Random(2), "back to top of the page"
    body_a, body_b = (random_prose(rng, 300, "ka mi ru lo pe") for _ in range(2))
    rows = [(1, f"{body_a} {footer}"), (2, f"{body_b} {footer}"), (3, body_a)]
    result_df = cluster_by_spot_signatures(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == {1: 1, 2: 2, 3: 1}


def test_handles_empty_input(spark):
    assert cluster_by_spot_signatures(documents(spark, [])).collect() == []
