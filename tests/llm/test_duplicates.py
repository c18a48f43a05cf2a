"""Tests for near-duplicate clustering and repeated span removal against brute-force references."""

import random
import statistics
from itertools import combinations, groupby, pairwise
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from hindscore.llm import bitmap_filter, lsh_forest, queries, repeated_hashes, repeats
from hindscore.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from hindscore.llm.repeats import remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    replace_random_words,
    create_df,
    edge_case_texts,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def test_clustering_matches_brute_force_on_large_clusters_chains_and_edge_cases(spark):
    rng = random.Random(0)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 90)
    unique_words = [f"w{n}" for n in range(104)]
    variants = [
        replace_random_words(rng, base_text, rng.randrange(1, 9)) for _ in range(500)
    ] + [base_text.upper()] * 200
    overlapping_texts = [
        f"{generate_text(rng, rng.randrange(8, 40))} {passage}" for _ in range(300)
    ]
    edit_chain = [generate_text(rng, 200)]
    for _ in range(30):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 4))
    boundary_texts = [
        " ".join(unique_words),
        " ".join(unique_words[:79]),
        " ".join(unique_words[26:]),
    ]
    texts = edge_case_texts() + variants + overlapping_texts + edit_chain
    rng.shuffle(texts)
    rows = list(enumerate(boundary_texts + texts, -3))
    actual = collect_sorted_tuples(
        cluster_near_duplicates(with_conflicting_columns(create_df(spark, rows)))
    )
    assert actual[:3] == [(-3, 100, -3, True), (-2, 75, -3, False), (-1, 74, -1, True)]
    assert actual == brute_force.find_duplicate_classes(rows)


def test_finds_duplicates_when_most_pairs_are_just_below_threshold(spark, monkeypatch):
    monkeypatch.setattr(bitmap_filter, "TILE_SETS", 100)
    rng = random.Random(0)
    base_text = generate_text(rng, 170)
    rows = [(n, replace_random_words(rng, base_text, 4)) for n in range(400)]
    expected = brute_force.find_duplicate_classes(rows)
    assert 50 < sum(is_representative for *_, is_representative in expected) < 380
    assert (
        collect_sorted_tuples(cluster_near_duplicates(create_df(spark, rows)))
        == expected
    )


def test_bitmap_filter_prunes_most_pairs_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bitmap_filter, "TILE_SETS", 70)
    rng = random.Random(0)
    shingles = [rng.getrandbits(64) - 2**63 for _ in range(330)]
    # Set sizes straddle 256, where the bitmap width doubles. The first two sets are exactly at the threshold.
    sets = [set(shingles[:320]), set(shingles[:240])]
    sets += [set(rng.sample(shingles, rng.randrange(240, 275))) for _ in range(200)]
    cluster_ids = [min(n, 150) for n in range(len(sets))]
    postings = [
        (0, n, cluster_ids[n], len(shingle_set), 150)
        for n, shingle_set in enumerate(sets)
    ]
    candidates_df = bitmap_filter.find_candidate_pairs(
        spark.createDataFrame(
            postings, "shingle long, id long, class long, size int, largest long"
        ),
        spark.createDataFrame(
            list(enumerate(map(list, sets))), "id long, shingles array<long>"
        ),
        75,
    )
    candidate_pairs = [
        tuple(sorted(pair))
        for pair in collect_sorted_tuples(candidates_df, "left", "right")
    ]
    cross_cluster_pairs = {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if cluster_ids[a] != cluster_ids[b]
    }
    similar_pairs = {
        (a, b)
        for a, b in cross_cluster_pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }
    assert (0, 1) in similar_pairs and similar_pairs <= set(
        candidate_pairs
    ) <= cross_cluster_pairs
    assert (
        len(set(candidate_pairs))
        == len(candidate_pairs)
        < len(cross_cluster_pairs) / 20
    )


def test_sample_corpus_clusters_match_brute_force(spark, sample):
    expected = brute_force.find_duplicate_classes(
        read_table_rows(sample, "documents", "doc_id", "text")
    )
    assert collect_sorted_tuples(queries.duplicate_classes(spark, sample)) == expected


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_text(random.Random(0), 60)
    unrelated_text = generate_text(random.Random(1), 60)
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (4, unrelated_text),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
    ]
    documents_df = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[0],
        *rows[3:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_near_duplicates(create_df(spark, [])).count()
        == remove_repeats(create_df(spark, [])).count()
        == 0
    )


def test_lsh_forest_finds_longest_prefix_neighbours_meeting_region_depth(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    rng = random.Random(0)
    regions = [
        region
        for region, size in enumerate([1, 2, 4, 5, 9, 20, 45, 300])
        for _ in range(size)
    ]
    keys = sorted(
        (region, bytes(rng.choices([0, 7], k=4)), doc_id)
        for doc_id, region in enumerate(regions)
    )
    expected, depths = [], set()
    for region, members in (
        (region, list(members)) for region, members in groupby(keys, lambda key: key[0])
    ):
        leaf_counts = [len({suffix[:n] for _, suffix, _ in members}) for n in range(4)]
        required_depth = next(
            (
                n
                for n, count in enumerate(leaf_counts)
                if len(members) <= lsh_forest.LEAF_SIZE * count
            ),
            4,
        )
        depths.add(required_depth)
        for i, ((_, _, previous_id), (_, suffix, doc_id)) in enumerate(
            pairwise(members), 1
        ):
            max_prefix_len = max(
                len(commonprefix([suffix, other])) for _, other, _ in members[:i]
            )
            expected += [
                (doc_id, region, previous_id, lsh_forest.MIN_DEPTH + max_prefix_len)
            ] * (max_prefix_len >= required_depth)
    rows = [
        (doc_id, [(region, int.from_bytes(suffix))]) for region, suffix, doc_id in keys
    ]
    neighbours_df = lsh_forest.find_neighbours(
        spark.createDataFrame(rows, f"id long, keys {lsh_forest.KEYS_SCHEMA}")
    )
    assert collect_sorted_tuples(neighbours_df.dropna()) == sorted(
        expected
    ) and depths == set(range(5))


def test_repetitive_texts_do_not_cause_partition_skew(spark, monkeypatch):
    rng = random.Random(0)
    captured_dfs = []
    df_class = type(spark.range(0))
    original_repartition = df_class.repartitionById
    monkeypatch.setattr(
        df_class,
        "repartitionById",
        lambda df, *args: captured_dfs.append(df) or original_repartition(df, *args),
    )
    remove_repeats(
        create_df(spark, [(n, f"{generate_text(rng, 30)} " * 8) for n in range(2500)]),
        shard_bytes=100_000,
    )
    total_bytes = F.sum(sum(map(F.length, repeated_hashes.Hashes._fields)))
    anchors_df, windows_df = (df for df in captured_dfs if "keys" in df.columns)
    for hashes_df in (anchors_df, windows_df):
        cells = (
            hashes_df.groupBy("cell")
            .agg(total_bytes.alias("size"), F.max("level").alias("level"))
            .collect()
        )
        assert max(cell.size for cell in cells) <= 2 * statistics.median(
            cell.size for cell in cells if cell.level
        )


@pytest.mark.parametrize("period", repeats.DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = repeats.DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def collect_normalized(df):
    return [
        (*counts, " ".join(brute_force.split_words(text)))
        for *counts, text in collect_sorted_tuples(df)
    ]


@pytest.mark.parametrize(
    "width, shard_bytes, fan_out",
    [
        (20, 8_000, 4096),
        (20, 10**8, 4096),
        (3, 50_000, 4096),
        (50, 50_000, 4096),
        (20, 8_000, 3),
    ],
)
def test_removes_repeated_spans_at_every_offset(
    spark, settings, monkeypatch, width, shard_bytes, fan_out
):
    monkeypatch.setattr(repeated_hashes, "MERGE_ENTRIES", 500)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng, texts = random.Random(0), edge_case_texts()
    for offset in range(32):
        for length in (width - 1, width, width + 9):
            passage = generate_text(rng, length)
            texts += [
                f"{generate_text(rng, prefix_len)} {passage}\n{generate_text(rng, offset % 3)}"
                for prefix_len in (offset, offset // 3)
            ]
    boilerplate = generate_text(rng, 70)
    texts += [f"{generate_text(rng, n % 17)}\t{boilerplate}" for n in range(200)]
    texts += [generate_text(rng, 3000, 2), boilerplate + boilerplate]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    result_df = remove_repeats(
        with_conflicting_columns(create_df(spark, rows)),
        width,
        shard_bytes,
        max_fan_out=fan_out,
    )
    assert collect_normalized(result_df) == brute_force.remove_repeated_spans(
        rows, width
    )


def test_remove_repeats_keeps_one_copy_across_null_and_duplicate_ids_and_preserves_whitespace(
    spark,
):
    text = generate_text(random.Random(0), 25)
    rows = [(None, text), (7, text), (7, text), (8, f"é\n{text}\tend"), (9, None)]
    expected = [
        (7, 25, 0, text),
        (7, 25, 25, ""),
        (8, 27, 25, "é\n\tend"),
        (9, 0, 0, None),
        (None, 25, 25, ""),
    ]
    assert collect_sorted_tuples(remove_repeats(create_df(spark, rows))) == expected


def test_repeated_passages_matches_brute_force_and_shuffles_corpus_once(spark, sample):
    rows = sorted(read_table_rows(sample, "documents", "doc_id", "text"))
    expected = [
        (*counts, brute_force.sha256(text))
        for *counts, text in brute_force.remove_repeated_spans(rows)
    ]
    result_df = queries.repeated_passages(spark, sample)
    assert sorted(map(tuple, result_df.collect())) == expected
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
    assert (final_plan.count("- Exchange "), final_plan.count("- ReusedExchange ")) == (
        5,
        2,
    )
