"""Queries that run the text operators with their production settings on a folder of Parquet tables.

``documents`` holds the corpus, ``labels`` quality labels for a subset of it, ``benchmark`` the test items
used for decontamination, ``pages`` raw web pages, and ``embeddings`` labelled vectors.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hindscore.llm import (
    decontamination,
    mixing,
    near_duplicates,
    pii,
    quality_rules,
    repeats,
    site_quality,
    warc,
    whitening,
    wrappers,
)
from hindscore.session import apply_defaults, create_scratch_folder

# Training mix: source weights assigned cyclically, total size as a multiple of the corpus, and epoch limit per source.
WEIGHT_CYCLE = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
# The integer that represents zero in a quantised embedding.
ZERO_POINT = 1_000_000


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the table ``<folder>/<table_name>.parquet``."""
    return apply_defaults(spark).read.parquet(f"{folder}/{table_name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, using its source as host and its language as path."""
    documents = read(spark, folder, "documents")
    classifier = site_quality.fit_classifier(documents, read(spark, folder, "labels"))
    return site_quality.score_quality(
        documents, classifier, host=F.col("source"), path=F.col("lang")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII: regex match counts by kind, a hash of the matches, and all regex and tagger spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(regex_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = pii.find_pii(
        read(spark, folder, "documents").select("doc_id", "text"), pii.default_tagger()
    )
    regex_spans = F.filter("spans", lambda span: ~span["learned"])
    digest = F.sha2(format_spans(regex_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, pii.PATTERNS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination: matched word count, item count and hash, and matched spans."""
    contamination = decontamination.find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.to_json("spans").alias("spans"),
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return near_duplicates.cluster_near_duplicates(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = wrappers.extract_main_text(read(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic statistics, whether it passes the quality rules, and which learned rule rejects it."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.learn_quality_rules(documents, read(spark, folder, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.evaluate_quality(documents, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the remaining words."""
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")),
            rf"[{mixing.WHITESPACE_CLASS}]{{2,}}|[\x09-\x0D]",
            " ",
        )
    )
    cleaned = repeats.remove_repeats(read(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def mixture_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    documents = read(spark, folder, "documents")
    plan = mixing.plan_mixture(
        documents,
        mixing.cyclic_weights(documents, WEIGHT_CYCLE),
        MIX_VOLUME,
        MAX_EPOCHS,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the web pages to WARC archives with deduplicated payloads, then read them back and return the page index."""
    path = f"{create_scratch_folder(spark, 'archives')}/pages"
    warc.write_archives(read(spark, folder, "pages"), path)
    return warc.page_index(warc.read_archives(spark, path))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid embedding's whitened coordinates, one per row, with fit metrics.

    A ``deviation`` that overflows 64 bits is null here; ``whitening.whiten`` returns it with 38-digit precision.
    """
    embeddings = read(spark, folder, "embeddings").select("vec_id", "embedding")
    fit = whitening.fit_whitening(embeddings, offset=ZERO_POINT)
    coordinates = F.posexplode("whitened").alias("index", "coordinate")
    return (
        whitening.whiten(embeddings, fit.model)
        .select("vec_id", "deviation", coordinates)
        .select(
            "vec_id",
            (F.col("index") + 1).alias("component"),
            F.lit(fit.model.n).cast("long").alias("n"),
            F.col("deviation").try_cast("long").alias("deviation"),
            F.col("coordinate").alias("whitened"),
            F.get(F.lit(fit.model.explained).cast("array<double>"), "index").alias(
                "explained"
            ),
            F.lit(fit.identity_error).alias("identity_error"),
        )
    )
