"""Cross-department topic modelling on project titles and summaries."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemirror.config import TEXT_FIELDS
from pagemirror.functions.words import words
from pagemirror.operators.skew import materialize_and_join
from pagemirror.runtime.scratch import materialise

# Document frequency bounds: very rare and very common words don't help distinguish topics.
MIN_PROJECTS_PER_WORD = 2
MAX_DOCUMENT_FREQUENCY = 0.2

# Limit on a word's bias towards one department, from 0 (baseline share) to 1 (all occurrences).
MAX_DEPARTMENT_BIAS = 0.25

WORDS_PER_TOPIC = 10
WORDS_PER_NAME = 3

_NUM_HASH_FEATURES = 2**15
_CLUSTERS_PER_TOPIC = 3


def find_topics(
    base_df: DataFrame,
    n_themes: int = 12,
    key: str = "project_key",
    texts: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """Return every project with its `topic_id`, `topic_name` and top-ranked `topic_words`.

    Department-specific words are excluded, as the clusters would otherwise mirror the departments.
    Projects are clustered by cosine similarity of their remaining IDF-weighted word sets
    (spherical k-means). Feature hashing allows a vocabulary of any size.

    `n_departments` and `main_department_share` measure the topic's spread across departments.
    Projects with no informative words are kept with a null topic.
    """
    distinct_words = F.array_distinct(words(*texts)).alias("words")
    projects = materialise(
        base_df.select(F.col(key).alias("id"), "department", distinct_words)
    )
    # With few topics, even topic-specific words have a high document frequency.
    informative_df = materialise(
        _filter_informative_words(projects, max(MAX_DOCUMENT_FREQUENCY, 1.5 / n_themes))
    )
    if informative_df.isEmpty():
        assignments = informative_df.withColumn("topic_id", F.lit(None).cast("int"))
    else:
        assignments = materialise(_cluster(informative_df, n_themes))
    topics = _name_topics(assignments).join(
        _compute_department_spread(assignments), "topic_id"
    )
    return (
        projects.join(assignments.select("id", "topic_id"), "id", "left")
        .join(F.broadcast(topics), "topic_id", "left")
        .select(F.col("id").alias(key), "department", *topics.columns)
    )


def _filter_informative_words(
    projects: DataFrame, max_doc_frequency: float
) -> DataFrame:
    """Remove rare, common and department-specific words from each project."""
    n_projects, n_labelled = projects.agg(F.count("*"), F.count("department")).first()
    department_shares = projects.groupBy("department").agg(
        F.try_divide(F.count("department"), F.lit(n_labelled)).alias("usual")
    )
    project_words = projects.select(
        "id", "department", F.explode("words").alias("word")
    )
    word_counts = project_words.groupBy("word", "department").agg(
        F.count("*").alias("n_uses"), F.count("department").alias("n_labelled")
    )
    baseline = F.max_by("usual", F.struct("n_labelled", -F.col("usual")))
    bias = F.try_divide(
        F.try_divide(F.max("n_labelled"), F.sum("n_labelled")) - baseline, 1 - baseline
    )
    max_doc_count = max(MIN_PROJECTS_PER_WORD, max_doc_frequency * n_projects)
    vocabulary = (
        materialize_and_join(word_counts, department_shares, ["department"], ["word"])
        .groupBy("word")
        .agg(F.sum("n_uses").alias("n_uses"), F.coalesce(bias, F.lit(0)).alias("lean"))
        .where(F.col("n_uses").between(MIN_PROJECTS_PER_WORD, max_doc_count))
        .where(F.col("lean") <= MAX_DEPARTMENT_BIAS)
    )
    return (
        materialize_and_join(project_words, vocabulary.select("word"), ["word"], ["id"])
        .groupBy("id", "department")
        .agg(F.collect_list("word").alias("words"))
    )


def _cluster(projects: DataFrame, n_themes: int) -> DataFrame:
    """Over-cluster with k-means, then merge, to avoid local optima that combine two topics."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="used", numFeatures=_NUM_HASH_FEATURES, binary=True
    )
    tf_df = hashing_tf.transform(projects)
    tfidf_df = IDF(inputCol="used", outputCol="features").fit(tf_df).transform(tf_df)
    # Words found in every project have zero IDF, and cosine distance is undefined for zero vectors.
    tfidf_df = tfidf_df.where(F.array_max(F.unwrap_udt("features")["values"]) > 0)
    if tfidf_df.isEmpty():
        return projects.withColumn("topic_id", F.lit(0))

    kmeans = KMeans(k=_CLUSTERS_PER_TOPIC * n_themes, seed=1, distanceMeasure="cosine")
    model = kmeans.fit(tfidf_df)
    centroids = np.array(model.clusterCenters())
    sizes = np.array(model.summary.clusterSizes[: len(centroids)])
    cluster_to_topic = F.lit(_merge_clusters(centroids * sizes[:, None], n_themes))
    topic_id = cluster_to_topic[F.col("prediction")].alias("topic_id")
    return model.transform(tfidf_df).select(*projects.columns, topic_id)


def _merge_clusters(cluster_sums: np.ndarray, n_themes: int) -> list[int]:
    """Map clusters to topics by greedily merging the pair that minimises |a| + |b| - |a + b|."""
    membership = np.eye(len(cluster_sums))
    gram = cluster_sums @ cluster_sums.T
    while len(membership) > n_themes:
        merged_gram = membership @ gram @ membership.T
        squared_norms = np.diag(merged_gram)
        norm_sums = np.add.outer(np.sqrt(squared_norms), np.sqrt(squared_norms))
        loss = norm_sums - np.sqrt(
            np.add.outer(squared_norms, squared_norms) + 2 * merged_gram
        )
        np.fill_diagonal(loss, np.inf)
        target, source = np.unravel_index(loss.argmin(), loss.shape)
        membership[target] += membership[source]
        membership = np.delete(membership, source, axis=0)
    return membership.argmax(axis=0).tolist()


def _name_topics(assignments: DataFrame) -> DataFrame:
    """Name each topic after the words that are frequent in it and rare in other topics."""
    occurrences = assignments.select("topic_id", F.explode("words").alias("word"))
    count = F.col("count")
    typicality = count * count / F.sum(count).over(Window.partitionBy("word"))
    rank_window = Window.partitionBy("topic_id").orderBy(F.desc("typicality"), "word")
    top_words = F.sort_array(F.collect_list(F.struct("nr", "word")))["word"]
    return (
        occurrences.groupBy("topic_id", "word")
        .count()
        .withColumn("typicality", typicality)
        .withColumn("nr", F.row_number().over(rank_window))
        .where(F.col("nr") <= WORDS_PER_TOPIC)
        .groupBy("topic_id")
        .agg(
            F.array_join(F.slice(top_words, 1, WORDS_PER_NAME), " / ").alias(
                "topic_name"
            ),
            F.array_join(top_words, " ").alias("topic_words"),
        )
    )


def _compute_department_spread(assignments: DataFrame) -> DataFrame:
    sizes = assignments.groupBy("topic_id", "department").agg(
        F.count("department").alias("size")
    )
    return sizes.groupBy("topic_id").agg(
        F.count("department").alias("n_departments"),
        F.try_divide(F.max("size"), F.sum("size")).alias("main_department_share"),
    )
