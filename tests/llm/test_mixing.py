"""Test mixing data sources according to target weights."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from hindscore.llm import queries
from hindscore.llm.mixing import cyclic_weights, mix, plan_mixture
from tests.llm import brute_force
from tests.llm.corpus import (
    create_df,
    edge_case_texts,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

WEIGHT_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})
COLUMNS = ["doc_id", "source", "size", "source_size", "target", "taken"]


def make_skewed_rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "￿", "", None], [40, 9, 8, 2, 5, 12, 1, 3], k=400
    )
    rows = [
        (n, generate_text(rng, rng.randrange(600)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(400 + n, text, "odd") for n, text in enumerate(edge_case_texts())]
    return [*rows, (500, None, "wordless"), rows[0], (None, "no id", "a")]


def assert_meets_targets(plan, rows):
    source_sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(brute_force.split_words(text))
    targets = brute_force.compute_mix_targets(source_sizes)
    assert Counter(row[:3] for row in plan) == Counter(
        (doc_id, source, len(brute_force.split_words(text)))
        for doc_id, text, source in rows
    )
    for _, source, size, source_size, target, n_words in plan:
        assert source_size == source_sizes[source] and target == pytest.approx(
            float(targets[source])
        )
        assert int(target / max(source_size, 1)) * size <= n_words <= 2 * size
        sampled_words[source] += n_words
        truncated_docs[source] += bool(size and n_words % size)
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(truncated_docs.values()) == 1


def test_each_source_meets_its_budget_regardless_of_partitioning(spark):
    rows = make_skewed_rows()
    documents = with_conflicting_columns(create_df(spark, rows))
    weights = cyclic_weights(documents, (3, 1, 2))
    plan = collect_sorted_tuples(plan_mixture(documents, weights, 1.5, 2), *COLUMNS)
    assert_meets_targets(plan, rows)
    assert (
        collect_sorted_tuples(
            plan_mixture(documents.repartition(5), weights, 1.5, 2), *COLUMNS
        )
        == plan
    )
    assert (
        collect_sorted_tuples(
            plan_mixture(documents, weights, 1.5, 2, seed=1), *COLUMNS
        )
        != plan
    )

    texts = {row[0]: row[1] for row in rows}
    planned_words = Counter()
    mixed_words = Counter()
    for doc_id, *_, n_words in plan:
        planned_words[doc_id] += n_words
    for doc_id, text, epoch, n_words in collect_sorted_tuples(
        mix(documents, weights, 1.5, 2), "doc_id", "text", "epoch", "taken"
    ):
        assert (
            texts[doc_id].startswith(text)
            and len(brute_force.split_words(text)) == n_words
            and epoch in (0, 1)
        )
        mixed_words[doc_id] += n_words
    assert mixed_words == planned_words


def test_skips_sources_without_valid_weights_and_caps_epochs(spark):
    documents = create_df(
        spark,
        [
            (n, "a b c d", source)
            for n, source in enumerate(["kept", "null", "minus", "absent"])
        ],
    )
    weights = create_df(
        spark,
        [
            ("kept", 1.0),
            ("kept", 2.0),
            ("null", None),
            ("minus", -1.0),
            ("unused", 5.0),
        ],
        WEIGHT_SCHEMA,
    )
    assert collect_sorted_tuples(
        plan_mixture(documents, weights, 1, 2.5), "doc_id", "taken"
    ) == [(0, 10), (1, 0), (2, 0), (3, 0)]
    assert mix(documents, weights.limit(0)).count() == 0


def test_budget_is_exact_when_cutoff_falls_within_duplicate_rows(spark):
    documents = create_df(spark, [(1, " a b\tc d", "only")] * 3)
    weights = create_df(spark, [("only", 1.0)], WEIGHT_SCHEMA)
    mixed = collect_sorted_tuples(mix(documents, weights, 1.5, 2), "epoch", "text")
    assert mixed == [(0, " a b\tc d")] * 3 + [(1, " a b"), (1, " a b\tc d")]


def test_empty_corpus_returns_empty_mix(spark):
    empty_df = create_df(spark, [])
    assert mix(empty_df, cyclic_weights(empty_df, (1,))).count() == 0


def test_sample_corpus_meets_targets_without_python_udfs(spark, sample):
    plan = queries.mixture_plan(spark, sample)
    assert_meets_targets(
        collect_sorted_tuples(plan, *COLUMNS),
        read_table_rows(sample, "documents", "doc_id", "text", "source"),
    )
    physical_plan = plan._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in physical_plan for node in ("Python", "Arrow", "SinglePartition")
    )
