"""Mix sources to target weights by word count, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindscore.llm.joins import broadcast_if_small
from hindscore.llm.shards import named
from hindscore.operators.frames import lookup_join
from hindscore.operators.ordering import with_position
from hindscore.session import materialize

WHITESPACE_CLASS = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(f"[^{WHITESPACE_CLASS}]+")), F.lit(0)
    ).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """Truncate the text after its ``n``-th word."""
    return F.array_join(
        F.slice(
            F.split(text, f"(?<=[^{WHITESPACE_CLASS}])(?=[{WHITESPACE_CLASS}])"),
            1,
            n.cast("int"),
        ),
        "",
    )


def _source_join_key(source: Column) -> Column:
    """Build a short, non-null join key for the source."""
    return F.coalesce(F.md5(source.cast("string")), F.lit(""))


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each source a ``weight`` from ``cycle``, round-robin in name order with nulls last."""
    sources = documents.select(named(source_col).alias("source")).distinct()
    ranked_df = with_position(sources, F.asc_nulls_last("source"))
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        ((F.col("position") - 1) % len(cycle)).cast("int"),
    )
    return ranked_df.select(F.col("source").alias(source_col), weight.alias("weight"))


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count by weight, redistributing any excess until all are within capacity.

    Each iteration runs one aggregation over the sources and increases the words allocated per unit of weight.
    """
    capacity = max_epochs * F.col("source_size").cast("double")
    weight = F.col("weight")
    is_capped = F.lit(False)
    prev_n_capped = -1
    allocation = F.lit(0.0)
    while True:
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(capacity, allocation))
        allocation = (
            (volume * total_words - (capped_words or 0.0)) * weight / uncapped_weight
        )
        is_capped = allocation > capacity
        prev_n_capped = n_capped


def _with_cumulative_words(df: DataFrame) -> DataFrame:
    """Add ``before``, the cumulative word count of preceding rows in the same source, ordered by ``key``.

    Keys are uniformly distributed, so equal-width buckets are balanced without sampling. A source with n rows
    gets sqrt(n) buckets, each sorted and summed independently, then offset by the preceding buckets' total.
    """
    key_fraction = F.col("key") / 2.0**64 + 0.5
    bucketed_df = df.withColumn(
        "range", F.floor(key_fraction * F.ceil(F.sqrt("source_rows")))
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    source_window = preceding.partitionBy("group").orderBy("range")
    bucket_window = preceding.partitionBy("group", "range")
    offsets = (
        bucketed_df.groupBy("group", "range")
        .agg(F.sum("size").alias("size"))
        .select("group", "range", F.sum("size").over(source_window).alias("shift"))
    )
    running_total = F.sum("size").over(bucket_window.orderBy("key", "id", "size"))
    return bucketed_df.join(offsets, ["group", "range"]).withColumn(
        "before", F.zeroifnull("shift") + F.zeroifnull(running_total)
    )


def _with_sampling_key(
    documents: DataFrame, seed: int, id_col: str, source_col: str, text_col: str
) -> DataFrame:
    """Wrap each document in a ``row`` struct, alongside its id, source, word count and hashed sampling ``key``."""
    doc_id, source = named(id_col), named(source_col)
    return documents.select(
        doc_id.alias("id"),
        source.alias("source"),
        _source_join_key(source).alias("group"),
        F.xxhash64(F.lit(seed), doc_id, source, named(text_col)).alias("key"),
        word_count(named(text_col)).alias("size"),
        F.struct("*").alias("row"),
    )


def _allocate_words(
    keyed_df: DataFrame,
    weights: DataFrame,
    source_col: str,
    volume: float,
    max_epochs: float,
) -> DataFrame:
    """Compute the words ``taken`` per row: its source's full ``epochs`` plus ``extra`` words in a final partial one."""
    if volume < 0 or max_epochs <= 0:
        raise ValueError("volume must not be negative, and max_epochs must be positive")
    doc_sizes = materialize(keyed_df.drop("row"))
    totals = doc_sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    source_weights = weights.groupBy(
        _source_join_key(named(source_col)).alias("group")
    ).agg(F.max("weight").alias("weight"))
    clamped_weight = F.greatest(
        F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)
    )
    sources = materialize(
        totals.join(source_weights, "group", "left").withColumn(
            "weight", clamped_weight
        )
    )
    cumulative_df = _with_cumulative_words(
        lookup_join(doc_sizes, _with_targets(sources, volume, max_epochs), ["group"])
    )
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    epochs = F.call_function("div", budget, epoch_size)
    extra = F.least(F.greatest(budget % epoch_size - F.col("before"), F.lit(0)), "size")
    return cumulative_df.withColumns(
        {"epochs": epochs, "extra": extra, "taken": epochs * F.col("size") + extra}
    )


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, source, ``size``, ``source_size``, source ``target`` and number of words ``taken``.

    The mixture has ``volume`` times the corpus word count, split across sources by their ``weight`` in
    ``weights``. Each source is capped at ``max_epochs`` times its size. A source's documents are sampled in
    hash order, epoch by epoch, and the one that exceeds the budget is truncated, so ``taken`` sums to
    exactly the rounded target. The result is deterministic regardless of input partitioning.

    Null text has zero words, and a null source is treated as its own source. Sources with a missing, null
    or negative weight are not sampled; if a source has several weights, the maximum is used. Rows with a null
    or duplicate id are treated as separate documents. Other columns are ignored. Empty input gives empty output.
    """
    keyed_df = _with_sampling_key(documents, seed, id_col, source_col, text_col)
    return _allocate_words(keyed_df, weights, source_col, volume, max_epochs).select(
        F.col("id").alias(id_col),
        F.col("source").alias(source_col),
        "size",
        "source_size",
        "target",
        "taken",
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Build the mixture described by ``plan_mixture``, emitting each row once per sampled ``epoch`` (zero-based).

    ``taken`` is the word count of that copy, and a partial copy's text is truncated to match. Rows that
    contribute no words are dropped. Other columns pass through, unless named ``epoch`` or ``taken``.

    To avoid shuffling the text, each row compares its key with the cutoff key of its source's final epoch.
    """
    keyed_df = _with_sampling_key(documents, seed, id_col, source_col, text_col)
    plan = materialize(
        _allocate_words(keyed_df, weights, source_col, volume, max_epochs)
    )
    cutoff_key = F.min(F.when(F.col("extra") < F.col("size"), F.col("key"))).alias(
        "cut_key"
    )
    cutoffs = broadcast_if_small(
        materialize(
            plan.groupBy("group").agg(F.max("epochs").alias("epochs"), cutoff_key)
        )
    )
    joined_df = keyed_df.join(cutoffs, "group")
    at_cutoff = F.col("key") == F.col("cut_key")

    n_copies = F.col("epochs") + (F.col("key") < F.col("cut_key")).cast("int")
    untruncated_df = joined_df.filter(~at_cutoff).select(
        "row", "size", (n_copies * F.col("size")).alias("taken")
    )
    # Duplicate rows share a key, so each row at the cutoff takes its allocation from its own plan entry.
    cutoff_plan = plan.drop("epochs").join(cutoffs, "group").filter(at_cutoff)
    cutoff_rows = lookup_join(
        cutoff_plan,
        joined_df.filter(at_cutoff).groupBy("group").agg(F.first("row").alias("row")),
        ["group"],
    )
    epochs = F.when(
        F.col("taken") > 0, F.sequence(F.lit(0), F.expr("int((taken - 1) div size)"))
    )
    exploded_df = untruncated_df.union(
        cutoff_rows.select(*untruncated_df.columns)
    ).withColumn("epoch", F.explode(epochs))
    n_words = F.least("size", F.col("taken") - F.col("epoch") * F.col("size"))
    text = F.col("row")[text_col]
    truncated_text = F.when(
        n_words < F.col("size"), first_words(text, n_words)
    ).otherwise(text)
    column_names = [
        name for name in documents.columns if name.lower() not in ("epoch", "taken")
    ]
    output_cols = (
        (truncated_text if name == text_col else F.col("row")[name]).alias(name)
        for name in column_names
    )
    return exploded_df.select(*output_cols, "epoch", n_words.alias("taken"))
