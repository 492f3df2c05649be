"""SpotSigs document fingerprints, implemented with DataFrame operations only.

A spot signature is a stopword plus the chain of content words after it (Theobald, Siddharth and
Paepcke, "SpotSigs", 2008). Stopwords occur mostly in prose, so menus, tables and other boilerplate
add few signatures. Documents are compared by the Jaccard similarity of their signature sets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemirror.functions.words import lower_case
from pagemirror.llm.classes import skew_safe_join, with_component_ids
from pagemirror.llm.frames import DOCUMENT_KEY, materialize, version
from pagemirror.llm.text import let
from pagemirror.operators.components import connected_components
from pagemirror.operators.skew import salted_join

# Articles, conjunctions, prepositions and forms of "to be" in English, German, French and Spanish.
COMMON_WORDS = (
    *"the a an and of to in is are was be it that this for with as on by".split(),
    *"der die das den ein eine und ist nicht mit von zu auf im sich".split(),
    *"le la les un une et est de des du que qui dans pour par sur au".split(),
    *"el los las una y es en del con por para se".split(),
)

# Including its anchor, a signature has five words.
CHAIN_LENGTH = 4
THRESHOLD = 0.8

# Use stopword anchors only if the total length of their distinct signatures exceeds this fraction
# of the text's word count.
MIN_SPOT_COVER = 0.25

_EPSILON = 1e-9
_SETS_PER_SPLIT = 4096


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    chain_length: int = CHAIN_LENGTH,
    spot_distance: int = 1,
) -> Column:
    """Return a text's sorted, distinct signature hashes. Chains take every `spot_distance`th word.

    Words are case-insensitive runs of letters and digits. If signature coverage doesn't exceed
    `MIN_SPOT_COVER`, every word becomes an anchor, so an isolated stopword or a footer can't
    determine the fingerprint. The result is never empty: a text without words (including null) is
    hashed as a whole.
    """
    text = F.coalesce(text, F.lit(""))

    def hash_chain(anchor: Column, words: Column, start: Column) -> Column:
        offsets = range(spot_distance - 1, spot_distance * chain_length, spot_distance)
        return F.xxhash64(anchor, *(F.get(words, start + offset) for offset in offsets))

    def build_anchor_signatures(words: Column) -> Column:
        nullable_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(*anchors), pos)
        )
        anchor_positions = F.array_compact(nullable_positions)

        def build_chains(content_words: Column) -> Column:
            # The anchor with index `i` is preceded by `pos - i` content words.
            valid_positions = F.filter(
                anchor_positions, lambda pos, i: pos - i < F.size(content_words)
            )
            return F.transform(
                valid_positions,
                lambda pos, i: hash_chain(words[pos], content_words, pos - i),
            )

        return let(F.filter(words, lambda word: ~word.isin(*anchors)), build_chains)

    def build_signatures_with_fallback(words: Column) -> Column:
        shingles = F.array_distinct(
            F.transform(words, lambda word, pos: hash_chain(word, words, pos + 1))
        )
        fallback = F.when(F.size(words) > 0, shingles).otherwise(
            F.array(F.xxhash64(text))
        )
        anchor_signatures = F.array_distinct(build_anchor_signatures(words))
        cutoff = F.size(words) * MIN_SPOT_COVER / (chain_length + 1)
        return let(
            anchor_signatures,
            lambda sigs: F.when(F.size(sigs) > cutoff, sigs).otherwise(fallback),
        )

    words = F.regexp_extract_all(lower_case(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.sort_array(let(words, build_signatures_with_fallback))


def fingerprint(signatures: Column) -> Column:
    """Format a signature set as space-separated hex hashes."""
    return F.lower(F.array_join(F.transform(signatures, lambda sig: F.hex(sig)), " "))


def length_partition(size: Column, threshold: float = THRESHOLD) -> Column:
    """Bucket sets by size so that any pair that can reach `threshold` is at most a bucket apart."""
    return F.floor(F.log(1 / threshold + _EPSILON, size))


def pruned_jaccard(a: Column, b: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity, short-circuiting to 0 if set sizes rule out `threshold`."""
    sizes = F.size(a), F.size(b)
    jaccard = let(
        F.size(F.array_intersect(a, b)),
        lambda overlap: overlap / (sum(sizes) - overlap),
    )
    return F.when(F.least(*sizes) / F.greatest(*sizes) >= threshold, jaccard).otherwise(
        0.0
    )


def cluster_by_spot_signatures(
    docs: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Cluster near-duplicates; return `doc_id`, `version`, `n_signatures`, `component_id` per row.

    The component id is the smallest id reachable through pairs with similarity of at least
    `threshold`; there are no false negatives. Rows with a null id get a null component.

    Sets are compared only within an index cell, and first only against the cell's pivot. This links
    a large group of near-duplicates in linear time and avoids pairwise comparisons within it.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and 1 at most")
    signatures = F.col("signatures")
    doc_signatures = materialize(
        docs.select(
            F.col("doc_id").cast("long"), version(), spot_signatures(F.col("text"))
        )
        .toDF(*DOCUMENT_KEY, "signatures")
        .withColumn("set_id", F.unhex(F.md5(signatures.cast("string"))))
        .withColumn("n_signatures", F.size(signatures))
    )
    signature_sets = materialize(
        doc_signatures.dropna().drop(*DOCUMENT_KEY).dropDuplicates(["set_id"])
    )
    prefix_index = materialize(_build_prefix_index(signature_sets, threshold))

    pivot_priority = F.struct(F.col("reach") / F.col("n_signatures"), "set_id")
    pivots = prefix_index.groupBy("cell").agg(
        F.max_by("set_id", pivot_priority).alias("other")
    )
    pivot_edges = materialize(
        _verify_candidates(
            skew_safe_join(prefix_index, pivots, "cell", "set_id", "inner"),
            signature_sets,
            threshold,
        )
    )
    edges = pivot_edges.union(
        _verify_candidates(
            _find_unconnected_pairs(prefix_index, pivot_edges, threshold),
            signature_sets,
            threshold,
        )
    )
    clustered_docs = with_component_ids(
        doc_signatures.drop("signatures"), "set_id", edges
    )
    return clustered_docs.select(*DOCUMENT_KEY, "n_signatures", "component_id")


def _build_prefix_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set in a `cell` per rarest signature, in its own length partition and the next.

    Similar sets must share one of these signatures (prefix filtering). Signatures unique to one set
    are omitted, which prunes most sets entirely. `reach` is the number of signatures from the
    indexed one onward, in rarest-first order.
    """
    size = F.col("n_signatures")
    postings = signature_sets.select(
        "set_id", size, F.explode("signatures").alias("signature")
    )
    # Both sides of the join are materialized, so AQE can split partitions skewed by a hot signature.
    shared_counts = materialize(
        postings.groupBy("signature").count().where("count > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("count"), "signature"
    )
    partition = length_partition(size, threshold)
    return (
        postings.join(shared_counts, "signature")
        .withColumn("reach", F.row_number().over(frequency_window))
        .where(F.col("reach") >= F.ceil(size * threshold - _EPSILON))
        .withColumn("partition", F.explode(F.array(partition, partition + 1)))
        .select(
            F.xxhash64("signature", "partition").alias("cell"), "set_id", size, "reach"
        )
    )


def _find_unconnected_pairs(
    prefix_index: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate pairs in each cell that are not already connected by `edges`.

    Only sets outside the cell's largest component are probed. In the cell of their rarest shared
    signature, the overlap of two sets is bounded by the smaller `reach` (positional filtering).
    This prunes the many texts that share only boilerplate.
    """
    components = connected_components(edges).toDF("set_id", "group")
    prefix_index = prefix_index.join(components, "set_id", "left").withColumn(
        "group", F.coalesce("group", "set_id")
    )
    prefix_index = materialize(prefix_index)
    cell_stats = (
        prefix_index.groupBy("cell", "group")
        .count()
        .groupBy("cell")
        .agg(
            F.max_by("group", "count").alias("largest"),
            F.ceil(F.sum("count") / _SETS_PER_SPLIT).alias("n_shares"),
        )
    )
    index_with_stats = materialize(
        skew_safe_join(prefix_index, cell_stats, "cell", "set_id", "inner")
    )
    salted_index = index_with_stats.withColumn(
        "share", F.pmod(F.xxhash64("set_id"), "n_shares")
    )
    replicated_probes = index_with_stats.where("group != largest").select(
        "cell",
        F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)).alias("share"),
        F.col("set_id").alias("other"),
        F.struct("group", "n_signatures", "reach").alias("its"),
    )
    min_overlap = (
        (F.col("n_signatures") + F.col("its.n_signatures"))
        * threshold
        / (1 + threshold)
    )
    can_match = F.least("reach", "its.reach") >= min_overlap - _EPSILON
    pairs = salted_index.join(replicated_probes, ["cell", "share"])
    return pairs.where(can_match & (F.col("group") != F.col("its.group")))


def _verify_candidates(
    candidates: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges (`a`, `b`) for the candidate pairs (`set_id`, `other`) that meet `threshold`."""
    endpoints = F.least("set_id", "other").alias("a"), F.greatest(
        "set_id", "other"
    ).alias("b")
    pairs = materialize(candidates.select(*endpoints).where("a != b").distinct())
    for join_key, salt_key in ("ab", "ba"):
        lookup = signature_sets.select(
            F.col("set_id").alias(join_key),
            F.col("signatures").alias(f"set_{join_key}"),
        )
        pairs = salted_join(pairs, lookup, [join_key], [salt_key])
    similarity = pruned_jaccard(F.col("set_a"), F.col("set_b"), threshold)
    return pairs.where(similarity >= threshold).select("a", "b")
