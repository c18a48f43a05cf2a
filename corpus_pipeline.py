"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact, and mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Every stage reads texts in full regardless of length, returns empty output for empty input, and
preserves extra columns of any name. Only the last stage adds or overwrites ``epoch`` and ``taken``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindscore.llm import decontamination, mixing, near_duplicates, pii, quality_rules
from hindscore.llm.queries import MAX_EPOCHS, MIX_VOLUME, WEIGHT_CYCLE, read
from hindscore.session import build_session, materialize


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, after the text has changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the labels.

    Null and empty texts are dropped as too short. Other nulls are ignored, and duplicate rows get the same result.
    """
    return quality_rules.filter_by_quality(
        docs, quality_rules.learn_quality_rules(docs, read(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Duplicate rows are reduced to one. Rows with no id or no words never count as duplicates and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, since the answer often appears nearby.

    Null and empty texts pass through unchanged. Other nulls are ignored, and duplicate rows get the same result.
    """
    return decontamination.decontaminate(
        docs, read(spark, sf_dir, "benchmark"), drop_from_share=0
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with their entity type. All rows are kept, including null and empty texts."""
    return _refresh_char_counts(pii.redact(docs, pii.default_tagger()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample or truncate documents so that each source meets its target share of words.

    A null source forms its own group. Rows with no words are dropped; rows with null or duplicate ids each count.
    """
    return _refresh_char_counts(
        mixing.mix(
            docs, mixing.cyclic_weights(docs, WEIGHT_CYCLE), MIX_VOLUME, MAX_EPOCHS
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Build and write the training mix from a directory of input tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder for the mix, which is written as Parquet"
    )
    args = parser.parse_args()
    run_pipeline(build_session("corpus-pipeline"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
