"""Entry points that apply one operator to a whole corpus and return per-document results.

A corpus is a folder with `documents.parquet` (doc_id, text, lang), `labels.parquet` (doc_id, toxic)
and `embeddings.parquet` (vec_id, embedding). Large values, such as texts, are returned as SHA-256
digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemirror.llm.block_anchors import remove_repeated_passages
from pagemirror.llm.bpe import encode
from pagemirror.llm.forest import find_nearest_neighbours
from pagemirror.llm.language import identify_language, train_language_filters
from pagemirror.llm.license_templates import MENTIONS, NOTICES
from pagemirror.llm.licenses import scan_licenses
from pagemirror.llm.packing import pack_documents
from pagemirror.llm.repeats import total_span_length
from pagemirror.llm.simhash import cluster_by_simhash
from pagemirror.llm.spotsigs import cluster_by_spot_signatures
from pagemirror.llm.suffix_levels import remove_repeated_bytes
from pagemirror.llm.text import split_on_whitespace, text_or_empty, word_count
from pagemirror.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from pagemirror.llm.vocabulary import load_vocabulary

WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% and flagging the rest as `held_out`."""
    docs = read_table(spark, data_dir)
    held_out = _assign_fold(4) == 2
    filters = train_language_filters(docs.where(~held_out))
    predictions = identify_language(docs, filters)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that also occur elsewhere and summarize the result per document."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir))
    kept_words = F.col("kept")
    n_removed = total_span_length(F.col("repeats"))
    return cleaned.withColumn("kept", split_on_whitespace(text_or_empty())).select(
        "doc_id",
        (F.size(kept_words) + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        F.sha2(F.array_join(kept_words, " "), 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 words and return their placements."""
    docs = read_table(spark, data_dir)
    return pack_documents(docs.withColumn("n_tokens", word_count(text_or_empty())))


def spot_signature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by spot signature similarity."""
    return cluster_by_spot_signatures(read_table(spark, data_dir)).drop("version")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 80% and flagging the rest as `held_out`."""
    docs = read_table(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier and summarize the result per document."""
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length(F.col("repeats")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the word-level tokenizer in TOKENIZER_DIR."""
    docs = read_table(spark, data_dir)
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode(docs, load_vocabulary(WORD_TOKENIZER), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Edges connect fingerprints within a Hamming distance of 4.
    """
    hash_hex = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return cluster_by_simhash(read_table(spark, data_dir)).select(
        "doc_id", hash_hex, "component_id"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's plain license mentions (the base matches) and all matched labels.

    The score is the confidence of the best match: 1 - 0.5 ** n_mandatory.
    """
    matches = F.col("matches")
    base_matches = F.col("base")

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(match_array["label"])), ",")

    uncertainty = F.pow(0.5, F.coalesce(F.array_max(matches["n_mandatory"]), F.lit(0)))
    return (
        scan_licenses(read_table(spark, data_dir), MENTIONS + NOTICES)
        .withColumn(
            "base", F.filter(matches, lambda match: match["template"] < len(MENTIONS))
        )
        .select(
            "doc_id",
            "n_words",
            F.size(base_matches).cast("long").alias("n_base"),
            F.array_min(base_matches["start"]).alias("first_word"),
            F.array_max(base_matches["start"]).alias("last_word"),
            format_labels(base_matches).alias("base_labels"),
            format_labels(matches).alias("labels"),
            (1 - uncertainty).alias("score"),
        )
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
