"""Test PII detection and redaction. All names, addresses, numbers and secrets here are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from hindscore.llm import crf, pii, pii_tagger, queries
from hindscore.llm.pii_examples import generate_labelled_examples
from tests.llm import brute_force
from tests.llm.corpus import (
    create_df,
    edge_case_texts,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

LENGTHS = np.array([3, 1, 4, 2])


@pytest.fixture(scope="module")
def tagger():
    return pii.default_tagger()


def collect_spans(spark, tagger, texts, learned_flags=(False, True)):
    documents = with_conflicting_columns(create_df(spark, list(enumerate(texts))))
    rows = collect_sorted_tuples(pii.find_pii(documents, tagger), "doc_id", "spans")
    return [
        [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["learned"] in learned_flags
        ]
        for _, spans in rows
    ]


def path_scores(emissions, transitions):
    """Yield a mapping from every possible label path to its score for each sequence."""
    for seq_emissions in np.split(emissions, np.cumsum(LENGTHS)[:-1]):
        paths = product(range(len(transitions)), repeat=len(seq_emissions))
        yield {
            path: seq_emissions[range(len(seq_emissions)), path].sum()
            + transitions[(0, *path[:-1]), path].sum()
            for path in paths
        }


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_path(seed, monkeypatch):
    monkeypatch.setattr(crf, "SEQUENCES_PER_BATCH", 3)
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(LENGTHS.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    expected = [
        label
        for scores in path_scores(emissions, transitions)
        for label in max(scores, key=scores.get)
    ]
    assert crf.viterbi(emissions, transitions, LENGTHS).tolist() == expected


@pytest.mark.parametrize("seed", range(5))
def test_chunking_long_sequences_preserves_labels(seed, monkeypatch):
    rng = np.random.default_rng(seed)
    emissions = 3 * rng.normal(size=(3000, 4))
    transitions = rng.normal(size=(4, 4))
    lengths = np.array([1, 2000, 999])
    monkeypatch.setattr(crf, "PIECE_TOKENS", 3000)
    unchunked_labels = crf.viterbi(emissions, transitions, lengths)
    monkeypatch.setattr(crf, "PIECE_TOKENS", 2)
    assert (
        crf.viterbi(emissions, transitions, lengths).tolist()
        == unchunked_labels.tolist()
    )


def test_long_line_is_decoded_in_bounded_chunks(tagger, monkeypatch):
    max_lengths, original_by_step = [], crf._by_step
    monkeypatch.setattr(
        crf,
        "_by_step",
        lambda *args: max_lengths.append(args[1].max()) or original_by_step(*args),
    )
    text = f"{generate_text(random.Random(0), 100_000)} Dear Jo Bloggs, and so on"
    assert [
        text[start:end] for *_, start, end in pii_tagger.tag(tagger, pa.array([text]))
    ] == ["Jo Bloggs,"]
    assert max(max_lengths) <= 2 * crf.PIECE_TOKENS


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    labels = rng.integers(3, size=10)
    paths = [tuple(path) for path in np.split(labels, np.cumsum(LENGTHS)[:-1])]

    def loss():
        scored = zip(path_scores(emissions, transitions), paths)
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[path]
            for scores, path in scored
        )

    for values, gradients in zip(
        (emissions, transitions),
        crf.compute_gradients(emissions, transitions, LENGTHS, labels),
    ):
        for index in np.ndindex(values.shape):
            base_loss = loss()
            values[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_pattern_spans_match_reference_regexes(spark, tagger):
    rng = random.Random(0)
    fragments = [
        *"a_@.-+ ()é😀\n",
        "1",
        "25",
        "256",
        "007",
        "4111111111111111",
        "b.c",
        "1.2.3.4",
        "555 0100",
        "x@y.z",
    ]
    texts = edge_case_texts() + [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ]
    assert collect_spans(spark, tagger, texts, [False]) == list(
        map(brute_force.pattern_spans, texts)
    )


def test_patterns_match_long_character_runs_in_linear_time(spark, tagger):
    texts = [
        "a" * 10**6 + " x@y.z",
        "1" * 10**6,
        "0" * 10**5 + "1.2.3.4",
        "+1" + " " * 10**6,
    ]
    expected = [[("email", 10**6 + 1, 10**6 + 6)], [], [("ip", 0, 10**5 + 7)], []]
    assert collect_spans(spark, tagger, texts, [False]) == expected


def test_tagger_finds_holdout_spans_missed_by_patterns(spark, tagger):
    holdout = generate_labelled_examples(400, seed=7).to_pydict()
    true_spans = {
        (row, *span.values())
        for row, spans in enumerate(holdout["spans"])
        for span in spans
    }
    pattern_spans, predicted_spans = (
        {
            (row, *span)
            for row, spans in enumerate(
                collect_spans(spark, tagger, holdout["text"], learned_flags)
            )
            for span in spans
        }
        for learned_flags in ([False], [False, True])
    )
    assert len(pattern_spans & true_spans) < 0.6 * len(true_spans)
    assert len(predicted_spans & true_spans) >= 0.93 * max(
        len(true_spans), len(predicted_spans)
    )


def test_redacts_only_pii_in_handwritten_examples(spark, tagger):
    hex_digits = "0f1e2d3c4b5a69788796a5b4c3d2e1f001234567"
    cases = {
        f'Set token = "{hex_digits}" before the first run.': 'Set token = "[SECRET]" before the first run.',
        f"Send Authorization: Bearer {hex_digits[:36]} with it": "Send Authorization: Bearer [SECRET] with it",
        "Please ask Dr. Ada Quill about the results.": "Please ask Dr. [NAME] about the results.",
        "Our desk (phone: 555-010-0142) opens early.": "Our desk (phone: [PHONE]) opens early.",
        "It came from 2001:db8::7f3a:12 last night.": "It came from [IP] last night.",
    }
    clean_texts = [
        f"This was fixed in commit {hex_digits} last week.",
        "Keep it secret as a token of trust, by 2031-04-09.",
    ]
    cases |= dict(zip(clean_texts, clean_texts))
    redacted = pii.redact(create_df(spark, list(enumerate(cases))), tagger)
    assert collect_sorted_tuples(redacted, "doc_id", "text") == list(
        enumerate(cases.values())
    )


def test_redacts_all_secrets_in_sample_corpus(spark, tagger, sample):
    documents = spark.read.parquet(f"{sample}/documents.parquet")
    secret_pattern = re.compile("(?i)[0-9a-f]{40}")
    assert any(
        secret_pattern.search(text)
        for (text,) in collect_sorted_tuples(documents, "text")
    )
    assert not any(
        secret_pattern.search(text)
        for (text,) in collect_sorted_tuples(pii.redact(documents, tagger), "text")
    )


def test_ignores_invalid_card_numbers_and_ip_addresses(spark, tagger):
    texts = ["card 4111111111111112 and host 300.10.1.25", "10.1.2.35 4111111111111111"]
    assert collect_spans(spark, tagger, texts) == [[], [("ip", 0, 9), ("card", 10, 26)]]


def test_tagger_learns_new_entity_type_from_custom_training_data(spark):
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    texts = [f"{'see ' * (n % 4)}AB-{1000 + n} in room {n}" for n in range(40)]
    rows = [(text, [("badge", text.index("AB"), text.index(" in"))]) for text in texts]
    edge_cases = [
        (None, None),
        ("", []),
        ("no spans", None),
        ("half a span", [(None, 0, 4)]),
    ]
    custom_tagger = pii.train_tagger(spark.createDataFrame(rows + edge_cases, schema))
    assert collect_spans(spark, custom_tagger, ["we saw é XY-4821 at 9"]) == [
        [("badge", 9, 16)]
    ]
    assert collect_spans(
        spark, pii.train_tagger(spark.createDataFrame([], schema)), ["XY-4821"]
    ) == [[]]


def test_redaction_modifies_only_detected_spans(spark, tagger):
    text = "Ünï mail jo@example.com, call (555) 010-0199. Dear Jo Bloggs,\nversion 2.0 is from 1999."
    documents = with_conflicting_columns(
        create_df(spark, [(1, text), (1, text), (2, ""), (None, None)])
    )
    redacted = pii.redact(documents, tagger)
    expected = "Ünï mail [EMAIL], call [PHONE]. Dear [NAME],\nversion 2.0 is from 1999."
    assert collect_sorted_tuples(redacted, "doc_id", "text") == [
        (1, expected),
        (1, expected),
        (2, ""),
        (None, None),
    ]
    assert collect_sorted_tuples(redacted.drop("text")) == collect_sorted_tuples(
        documents.drop("text")
    )
    assert pii.redact(create_df(spark, []), tagger).count() == 0


def test_sample_corpus_matches_reference_and_clean_documents_have_no_spans(
    spark, sample
):
    texts = dict(read_table_rows(sample, "documents", "doc_id", "text"))
    for doc_id, *counts, digest, spans in collect_sorted_tuples(
        queries.personal_data(spark, sample)
    ):
        expected = brute_force.pattern_spans(texts[doc_id])
        serialized = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == brute_force.sha256(",".join(serialized)) and set(
            serialized
        ) <= set(spans.split(","))
        assert spans == "" or any(char.isdigit() for char in texts[doc_id])
