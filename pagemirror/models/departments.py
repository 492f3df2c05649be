"""Predict a project's department from its title and summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.config import TEXT_FIELDS
from pagemirror.functions.words import words
from pagemirror.models.splits import data_split, is_train
from pagemirror.operators.skew import materialize_and_join
from pagemirror.runtime.scratch import materialise

# Dirichlet smoothing: pseudo-count per department, distributed by overall training word frequency.
PRIOR_WORDS = 300

# Weights are summed as fixed-point integers so that predictions don't depend on row order.
_WEIGHT_SCALE = 10**6


def predict_departments(base: DataFrame) -> DataFrame:
    """Return each project with its `data_split` and a `predicted_department` based on its text.

    Uses naive Bayes over each project's distinct words. The model is a table of counts per word and
    department, so it scales to any number of both. Candidates are the departments that share a word
    with the project, with ties broken by name. Without any, the most frequent department is used.
    """
    projects = materialise(
        base.select(
            "project_key",
            "department",
            data_split("project_key", F.col("department").isNotNull()),
            F.array_distinct(words(*TEXT_FIELDS)).alias("words"),
        )
    )
    train = projects.where(is_train())
    department_stats = materialise(
        train.groupBy("department").agg(
            F.count("*").alias("n_projects"), F.sum(F.size("words")).alias("n_uses")
        )
    )
    total_words, majority_department = department_stats.agg(
        F.sum("n_uses"),
        F.min_by("department", F.struct(-F.col("n_projects"), "department")),
    ).first()

    word = F.explode("words").alias("word")
    project_words = projects.select(
        "project_key", F.size("words").alias("n_words"), word
    )
    candidate_scores = (
        materialize_and_join(
            project_words,
            _compute_word_weights(train, total_words or 0),
            ["word"],
            ["project_key"],
        )
        .groupBy("project_key", "n_words", "department")
        .agg((F.sum("weight") / _WEIGHT_SCALE).alias("weight"))
    )
    length_penalty = F.col("n_words") * F.log1p(F.col("n_uses") / PRIOR_WORDS)
    ranking_key = F.struct(
        length_penalty - F.col("weight") - F.log("n_projects"), "department"
    )
    best_candidates = (
        materialize_and_join(
            candidate_scores, department_stats, ["department"], ["project_key"]
        )
        .groupBy("project_key")
        .agg(F.min_by("department", ranking_key).alias("best"))
    )
    prediction = F.coalesce("best", F.lit(majority_department)).alias(
        "predicted_department"
    )
    metadata = projects.drop("words")
    return metadata.join(best_candidates, "project_key", "left").select(
        *metadata.columns, prediction
    )


def _compute_word_weights(train: DataFrame, total_words: int) -> DataFrame:
    """Return the scaled log ratio of smoothed count to prior count for each word and department."""
    department_words = train.select("department", F.explode("words").alias("word"))
    counts = materialise(department_words.groupBy("word", "department").count())
    prior = (F.sum("count") * PRIOR_WORDS / total_words).alias("prior")
    weight = (F.log1p(F.col("count") / F.col("prior")) * _WEIGHT_SCALE).cast("long")
    counts_with_prior = materialize_and_join(
        counts, counts.groupBy("word").agg(prior), ["word"], ["department"]
    )
    return counts_with_prior.select("word", "department", weight.alias("weight"))
