"""Tests for scaled MinHash (FracMinHash) sketches against exact shingle sets."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from hindscore.llm import fingerprints
from hindscore.llm.fingerprints import (
    MAX_HASH,
    downsample_sketch,
    containment,
    resemblance,
    union,
    with_sketches,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    create_df,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def shingle_hash(words: tuple[bytes, ...]) -> int:
    """Hash a shingle by combining the hashes of its longest proper prefix and suffix of power-of-two length."""
    if len(words) == 1:
        return xxhash.xxh3_64_intdigest(words[0])
    part_len = 1 << (len(words) - 1).bit_length() - 1
    value = (
        shingle_hash(words[:part_len]) * 0x9E3779B97F4A7C15
        + shingle_hash(words[-part_len:])
    ) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def build_sketch(*texts: str | None, scale: int = 8) -> tuple:
    hashes = sorted(
        {shingle_hash(shingle) >> 1 for text in texts for shingle in shingles(text)}
    )
    return (
        scale,
        min(hashes, default=None),
        [value for value in hashes if value <= MAX_HASH // scale],
    )


def compare_sketches(spark, pairs, operation, scales=(8, 8)) -> list:
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "at int, a string, b string"
    )
    sketches_df = with_sketches(
        with_sketches(pairs_df, {"a": "a"}, scales[0]), {"b": "b"}, scales[1]
    )
    return [
        value
        for _, value in sorted(sketches_df.select("at", operation("a", "b")).collect())
    ]


@pytest.mark.parametrize("scale", [1, 8, 1000])
def test_sketch_contains_exactly_the_hashes_within_threshold(spark, scale):
    rng = random.Random(scale)
    texts = [
        *edge_case_texts(),
        *(generate_text(rng, n_words, 30) for n_words in range(1, 40)),
    ]
    actual = (
        with_sketches(create_df(spark, list(enumerate(texts))), scale=scale)
        .select("doc_id", "sketch")
        .collect()
    )
    assert [tuple(sketch) for _, sketch in sorted(actual)] == [
        build_sketch(text, scale=scale) for text in texts
    ]


def test_estimates_are_exact_at_scale_one(spark):
    rng = random.Random(2)
    pairs = [
        (text, replace_random_words(rng, text, n // 20) + " " + generate_text(rng, n))
        for n in (5, 30, 200)
        for text in [generate_text(rng, n)]
    ]
    shingle_sets = [(shingles(first), shingles(second)) for first, second in pairs]
    assert compare_sketches(spark, pairs, resemblance, (1, 1)) == [
        len(a & b) / len(a | b) for a, b in shingle_sets
    ]
    assert compare_sketches(spark, pairs, containment, (1, 1)) == [
        len(a & b) / len(a) for a, b in shingle_sets
    ]


def test_containment_detects_excerpt_in_much_longer_text(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 80_000)
    excerpts = [
        " ".join(long_text.split()[9000 : 9000 + n]) + " " + generate_text(rng, 800 - n)
        for n in (0, 200, 400, 600, 800)
    ]
    pairs = [(excerpt, long_text) for excerpt in excerpts]
    actual = compare_sketches(spark, pairs, containment)
    assert (actual[0], actual[-1]) == (0, 1) and actual == pytest.approx(
        [0, 0.25, 0.5, 0.75, 1], abs=0.12
    )
    assert max(compare_sketches(spark, pairs, resemblance)) < 0.02


def test_resemblance_distinguishes_short_texts_with_no_sampled_hashes(spark):
    pairs = [
        ("one two", "ONE  two"),
        ("one two", "two one"),
        ("one", None),
        (None, " "),
        ("one", "one " * 9),
    ]
    assert compare_sketches(spark, pairs, resemblance, (10**9, 10**9)) == [
        1,
        0,
        0,
        1,
        0,
    ]
    assert compare_sketches(spark, pairs, containment, (10**9, 10**9)) == [None] * 5


def test_union_and_downsampling_match_recomputed_sketches(spark):
    rng = random.Random(4)
    pairs = [
        (generate_text(rng, 300, 4), generate_text(rng, 500, 4)),
        ("one", "two"),
        (None, "one"),
        (None, None),
    ]
    assert list(map(tuple, compare_sketches(spark, pairs, union, (2, 6)))) == [
        build_sketch(*pair, scale=6) for pair in pairs
    ]
    downsampled = compare_sketches(
        spark, pairs, lambda a, _: downsample_sketch(downsample_sketch(a, 16), 4)
    )
    assert list(map(tuple, downsampled)) == [
        build_sketch(first, scale=16) for first, _ in pairs
    ]
    assert compare_sketches(spark, pairs, resemblance, (2, 6)) == compare_sketches(
        spark, pairs, resemblance, (6, 6)
    )


def test_serialization_round_trips_and_null_sketches_propagate(spark):
    sketches_df = with_sketches(create_df(spark, list(enumerate(edge_case_texts()))))
    rows = sketches_df.select(
        "sketch", fingerprints.parse_sketch(fingerprints.serialize_sketch("sketch"))
    ).collect()
    assert all(original == parsed for original, parsed in rows)
    null_sketch = F.lit(None).cast(sketches_df.schema["sketch"].dataType)
    result_columns = [
        operation("sketch", null_sketch)
        for operation in (resemblance, containment, union)
    ]
    assert set(
        sketches_df.select(
            *result_columns,
            downsample_sketch(null_sketch, 9),
            fingerprints.serialize_sketch(null_sketch),
        ).first()
    ) == {None}


def test_merges_sketches_by_group_and_estimates_containment_of_new_documents(spark):
    rng = random.Random(5)
    passage = generate_text(rng, 100)
    corpus = [
        (n, f"{passage} {generate_text(rng, 60)}", "hot" if n % 3 else None)
        for n in range(60)
    ] + [(60, None, "blank")]
    merged_df = fingerprints.merge_sketches(
        with_sketches(with_conflicting_columns(create_df(spark, corpus))), "source"
    )
    for source in ("hot", None, "blank"):
        hashes = sorted(
            row.hash
            for row in merged_df.filter(F.col("source").eqNullSafe(source)).collect()
        )
        assert (
            hashes
            == build_sketch(
                *(text for _, text, doc_source in corpus if doc_source == source)
            )[2]
        )

    new_documents = [
        (1, passage),
        (1, passage),
        (2, generate_text(rng, 200)),
        (3, f"{passage} {generate_text(rng, 100)}"),
        (None, None),
    ]
    actual = fingerprints.estimate_containment(
        with_sketches(
            with_conflicting_columns(create_df(spark, new_documents)), scale=2
        ),
        merged_df,
    ).collect()
    corpus_hashes = set(build_sketch(*(text for _, text, _ in corpus))[2])
    hashes_by_id = {
        doc_id: set(build_sketch(text)[2]) for doc_id, text in new_documents
    }
    assert {row[0]: row[1:] for row in actual} == {
        doc_id: (
            len(doc_hashes),
            len(doc_hashes & corpus_hashes),
            len(doc_hashes & corpus_hashes) / len(doc_hashes) if doc_hashes else None,
        )
        for doc_id, doc_hashes in hashes_by_id.items()
    }


def test_preserves_other_columns_and_duplicate_rows_without_shuffle(spark, capsys):
    input_df = with_conflicting_columns(
        spark.createDataFrame(
            [(None, "a b", "old")] * 2, "doc_id long, text string, Sketch string"
        )
    )
    sketches_df = with_sketches(input_df)
    assert sketches_df.columns == ["doc_id", *CONFLICTING_COLUMNS, "sketch"]
    assert [tuple(row.sketch) for row in sketches_df.collect()] == [
        build_sketch("a b")
    ] * 2
    sketches_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_empty_input_returns_no_rows_and_invalid_scale_raises(spark):
    empty_df = with_sketches(create_df(spark, []))
    assert (
        empty_df.isEmpty()
        and fingerprints.estimate_containment(
            empty_df, fingerprints.merge_sketches(empty_df)
        ).isEmpty()
    )
    with pytest.raises(ValueError, match="scale"):
        with_sketches(create_df(spark, []), scale=0)
