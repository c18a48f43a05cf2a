"""Helpers for joining small, narrow tables to documents without shuffling the document text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindscore.llm.shards import named

# Assumes rows of one or two integers, which gives a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
MAX_LABELLED_ROWS = 20_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count fixed-width rows and add a broadcast hint if within ``max_rows``. Larger inputs are left to shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str,
    text_col: str,
    max_rows: int = MAX_LABELLED_ROWS,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents for training, with columns ``draw``, ``good`` and ``text``.

    The sample is deterministic: it takes the labels with the smallest id hash (``draw``). Null labels and
    labels with no matching document are ignored. If an id has several labels or texts, the minimum is used.
    """
    sampled_labels = (
        labels.select(
            named(id_col).alias("id"), (named(label_col).cast("int") > 0).alias("good")
        )
        .dropna()
        .groupBy("id")
        .agg(F.min("good").alias("good"))
        .withColumn("draw", F.xxhash64("id"))
        .orderBy("draw", "id")
        .limit(max_rows)
    )
    texts = documents.select(named(id_col).alias("id"), named(text_col).alias("text"))
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("draw", "good")
        .agg(F.min("text").alias("text"))
    )
