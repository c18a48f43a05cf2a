"""Score document quality from text, host and path, using hierarchical empirical Bayes.

A classifier gives each text a probability of being good. These are aggregated per path and per host
into beta posteriors, each shrunk toward its parent level according to how little the groups vary
in the data. The path's posterior then replaces the classifier's own prior.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindscore.llm.joins import MAX_LABELLED_ROWS, sample_labelled_texts
from hindscore.llm.shards import named
from hindscore.llm.text_stats import FEATURES, text_statistics, training_arrays
from hindscore.operators.frames import lookup_join
from hindscore.session import materialize

# Bounds on prior strength, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6
NEWTON_STEPS = 25


class TextClassifier(NamedTuple):
    """Logistic regression over ``text_stats.FEATURES``, with the positive rate of its training data."""

    weights: dict[str, float]
    intercept: float
    base_rate: float

    def log_odds(self) -> Column:
        """Return the log odds that a text is good, as an expression over its feature columns."""
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled: int = MAX_LABELLED_ROWS,
    penalty: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TextClassifier:
    """Fit a classifier on at most ``max_labelled`` documents. Without usable labels it always predicts 0.5."""
    labelled_df = sample_labelled_texts(
        documents, labels, label_col, id_col, text_col, max_labelled
    )
    features, targets = training_arrays(text_statistics(labelled_df))
    if not len(targets):
        return TextClassifier({}, 0.0, 0.5)
    mean = features.mean(0)
    std = np.maximum(features.std(0), 0.05)
    design = np.column_stack([(features - mean) / std, np.ones(len(targets))])
    # Regularize the intercept just enough to keep it finite when all labels are the same.
    weights = np.zeros(design.shape[1])
    penalties = np.append(np.full(len(FEATURES), penalty), 0.1)
    for _ in range(NEWTON_STEPS):
        predictions = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * predictions * (1 - predictions)) @ design + np.diag(
            penalties
        )
        weights += np.linalg.solve(
            hessian, design.T @ (targets - predictions) - penalties * weights
        )
    coefs = weights[:-1] / std
    base_rate = predictions.mean()
    return TextClassifier(
        dict(zip(FEATURES, coefs.tolist())),
        float(weights[-1] - coefs @ mean),
        float(base_rate),
    )


def _logit(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(clipped / (1 - clipped))


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _posterior(
    score_sum: Column, n: Column, prior: Column | float, strength: float
) -> Column:
    return (score_sum + strength * prior) / (n + strength)


def _prior_strength(within_var: float, between_var: float) -> float:
    """Return the prior's pseudo-count: the clipped ratio of within-group to between-group variance."""
    return (
        float(np.clip(within_var / between_var, MIN_STRENGTH, MAX_STRENGTH))
        if between_var > 1e-12
        else MAX_STRENGTH
    )


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global rate and the host and path prior strengths by nested analysis of variance."""
    n, score_sum = F.col("host_n"), F.col("host_good")
    terms = [
        F.lit(1),
        "n_paths",
        n,
        score_sum,
        "squares",
        "path_fit",
        score_sum * score_sum / n,
        n * n,
        "size2",
        F.col("size2") / n,
    ]
    sums = host_stats.agg(*(F.sum(term).cast("double") for term in terms)).first()
    (
        n_hosts,
        n_paths,
        n_docs,
        total_score,
        total_ss,
        path_ss,
        host_ss,
        host_size_sq,
        path_size_sq,
        nested_size,
    ) = sums
    if not n_docs:
        return 0.5, MAX_STRENGTH, MAX_STRENGTH
    rate = total_score / n_docs

    def estimate_variance(
        sum_squares: float, divisor: float, default: float = 0.0
    ) -> float:
        return max(sum_squares, 0.0) / divisor if divisor > 1e-9 else default

    within_var = estimate_variance(
        total_ss - path_ss,
        n_docs - n_paths,
        estimate_variance(total_ss - host_ss, n_docs - n_hosts, rate * (1 - rate)),
    )
    path_var = estimate_variance(
        path_ss - host_ss - (n_paths - n_hosts) * within_var, n_docs - nested_size
    )
    expected_ss = (n_hosts - 1) * within_var + (
        nested_size - path_size_sq / n_docs
    ) * path_var
    host_var = estimate_variance(
        host_ss - total_score * rate - expected_ss, n_docs - host_size_sq / n_docs
    )
    return (
        rate,
        _prior_strength(within_var + path_var, host_var),
        _prior_strength(within_var, path_var),
    )


def shrink_by_site(scored_df: DataFrame, base_rate: float) -> DataFrame:
    """Add posterior columns to a DataFrame of ``host``, ``path`` and ``text_quality``. The input is read twice.

    A document's prior excludes the document itself, and the host-level term excludes its path, so
    no evidence is counted twice. The prior for a single-document site is therefore the global rate.
    """
    text_quality = F.col("text_quality")
    path_n, path_good, host_n, host_good = map(
        F.col, ["path_n", "path_good", "host_n", "host_good"]
    )
    sums = scored_df.groupBy("host", "path").agg(
        F.count("*").cast("double"),
        F.sum(text_quality),
        F.sum(text_quality * text_quality),
    )
    path_stats = materialize(
        sums.toDF("host", "path", "path_n", "path_good", "squares")
    )
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("n_paths"),
        F.sum(path_n).alias("host_n"),
        F.sum(path_good).alias("host_good"),
        F.sum("squares").alias("squares"),
        F.sum(path_good * path_good / path_n).alias("path_fit"),
        F.sum(path_n * path_n).alias("size2"),
    )
    rate, host_strength, path_strength = _estimate_hyperparameters(host_stats)
    site_stats = lookup_join(
        path_stats.drop("squares"),
        host_stats.select("host", "host_n", "host_good"),
        ["host"],
    )
    path_prior = _posterior(host_good - path_good, host_n - path_n, rate, host_strength)
    doc_prior = _posterior(
        path_good - text_quality, path_n - 1, path_prior, path_strength
    )
    posteriors = {
        "host_quality": _posterior(host_good, host_n, rate, host_strength),
        "path_quality": _posterior(path_good, path_n, path_prior, path_strength),
        "quality": _sigmoid(
            _logit(text_quality) - _logit(F.lit(base_rate)) + _logit(doc_prior)
        ),
    }
    # Round so that reruns agree regardless of floating-point summation order across tasks.
    rounded = (F.round(value, 6).alias(name) for name, value in posteriors.items())
    return lookup_join(scored_df, site_stats, ["host", "path"]).select(
        *map(named, scored_df.columns), *rounded
    )


def score_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, four quality probabilities, and a ``kept`` flag.

    ``text_quality`` uses only the full text, ``host_quality`` and ``path_quality`` are the site
    posteriors over all rows, and ``quality`` combines them. ``kept`` is ``quality >= threshold``.
    For web pages, take ``host`` and ``path`` from ``urls``.

    A null text is treated as empty. A null host or path becomes the empty string and is grouped normally.
    Rows with a null or duplicate id are scored and counted like the rest, other columns are ignored, and
    empty input returns no rows. Texts are never shuffled, and map-side aggregation handles skewed sites.
    """
    site_cols = [
        F.coalesce(column.cast("string"), F.lit("")).alias(name)
        for name, column in [("host", host), ("path", path)]
    ]
    input_df = documents.select(
        named(id_col).alias("id"), *site_cols, named(text_col).alias("text")
    )
    text_quality = _sigmoid(classifier.log_odds()).alias("text_quality")
    scored_df = materialize(
        text_statistics(input_df).select("id", "host", "path", text_quality)
    )
    flagged_df = shrink_by_site(scored_df, classifier.base_rate).withColumn(
        "kept", F.col("quality") >= threshold
    )
    return flagged_df.withColumnRenamed("id", id_col)
