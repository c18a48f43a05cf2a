"""Filter documents by quality, using two fixed rules and a decision list learned from labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindscore.llm.decision_list import Rule, first_match_sql, learn_rules
from hindscore.llm.joins import MAX_LABELLED_ROWS, sample_labelled_texts
from hindscore.llm.shards import named
from hindscore.llm.text_stats import FEATURES, text_statistics, training_arrays

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled: int = MAX_LABELLED_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[Rule]:
    """Learn rules over ``text_stats.FEATURES`` that reject documents similar to those whose ``label_col`` is 0.

    Training uses at most ``max_labelled`` documents, excluding those that fail the fixed rules, since
    the fixed rules are applied first. Returns no rules if there are no usable labels.
    ``decision_list.first_match_sql`` renders the rules as the expression that Spark will evaluate.
    """
    labelled = sample_labelled_texts(
        documents, labels, label_col, id_col, text_col, max_labelled
    )
    features, is_high_quality = training_arrays(
        evaluate_quality(labelled, []).filter("NOT base_failed")
    )
    return learn_rules(dict(zip(FEATURES, features.T)), ~is_high_quality)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule],
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    text_col: str = "text",
) -> DataFrame:
    """Replace the text column with its statistics and quality check results, without a shuffle.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty texts.
    ``rule`` is the number of the first learned rule that rejects the text, and ``kept`` is true if all
    rules pass. Rows are evaluated independently on their full text, so duplicates get the same result.
    Empty input gives empty output. Other columns are preserved, unless an output column has the same name.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | too_repetitive
    matched_rule = F.expr(first_match_sql(rules))
    result_cols = {
        "base_failed": base_failed,
        "rule": matched_rule,
        "kept": ~base_failed & matched_rule.isNull(),
    }
    return text_statistics(documents, text_col).withColumns(result_cols)


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Rule], text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns unchanged."""
    packed = documents.select(F.struct("*").alias("row"), named(text_col).alias("text"))
    return evaluate_quality(packed, rules).filter("kept").select("row.*")
