"""Detect and redact PII using validated regex matches, supplemented by a trained tagger."""

import re
import string
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindscore.llm.pii_examples import generate_labelled_examples
from hindscore.llm.pii_tagger import Tagger, tag, train
from hindscore.llm.shards import pack_columns, unpack_columns, with_computed_columns

MAX_EXAMPLES, MAX_EXAMPLE_CHARS = 5_000, 2_000

Span = tuple[str, int, int, bool]


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_valid_ipv4(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_valid_card_number(text: str) -> bool:
    digits = _digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The regex and match validator for each kind of PII. (*SKIP) prevents a failed search from
# restarting inside the same run of characters, which would take quadratic time on a long run.
PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_valid_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 10 <= len(_digits(text)) <= 15,
    ),
}
_LEADING_PUNCTUATION = string.punctuation.replace("+", "").replace("(", "")


def default_tagger() -> Tagger:
    """Train a tagger on the built-in examples."""
    return train(generate_labelled_examples())


def train_tagger(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end`` in code points).

    Training uses a deterministic sample of at most ``max_examples`` rows of at most ``max_chars`` each.
    """
    examples = labelled.select("text", "spans").filter(F.length("text") <= max_chars)
    return train(
        examples.orderBy(F.xxhash64("text", "spans")).limit(max_examples).toArrow()
    )


def _fails_validation(kind: str, text: str) -> bool:
    """Check whether text matches a kind's regex but fails its validator, which word shapes cannot detect."""
    return (
        kind in PATTERNS
        and bool(PATTERNS[kind][0].fullmatch(text))
        and not PATTERNS[kind][1](text)
    )


def _find_regex_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, is_valid) in PATTERNS.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, *match.span(), False)
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _detect_spans(
    tagger: Tagger, texts: pa.Array
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and sorted spans of each text that may contain PII."""
    predictions_by_row = {
        row: []
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist()
    }
    for row, *span in tag(tagger, texts):
        predictions_by_row.setdefault(row, []).append(span)
    for row, predictions in predictions_by_row.items():
        text = texts[row].as_py()
        spans, regex_mask = list(_find_regex_spans(text)), bytearray(len(text))
        for _, start, end, _ in spans:
            regex_mask[start:end] = b"\1" * (end - start)
        for kind, start, end in predictions:
            end = start + len(text[start:end].rstrip(string.punctuation))
            start = end - len(text[start:end].lstrip(_LEADING_PUNCTUATION))
            is_new = any(
                char.isalnum() and not is_matched
                for char, is_matched in zip(text[start:end], regex_mask[start:end])
            )
            if is_new and not _fails_validation(kind, text[start:end]):
                spans.append((kind, start, end, True))
        yield row, text, sorted(spans, key=lambda span: span[1])


def _find_pii_batch(tagger: Tagger, texts: pa.Array) -> dict:
    spans_by_row = {row: spans for row, _, spans in _detect_spans(tagger, texts)}
    return {"spans": [spans_by_row.get(row, []) for row in range(len(texts))]}


def _redact_batch(tagger: Tagger, texts: pa.Array) -> dict:
    redacted = texts.to_pylist()
    for row, text, spans in _detect_spans(tagger, texts):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        redacted[row] = "".join(parts) + text[cursor:]
    return {"text": redacted}


def find_pii(documents: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Replace the text column with the detected PII ``spans``, without a shuffle.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``learned`` flag.
    All leftmost matches of ``PATTERNS`` that pass validation are included. Tagger predictions are added
    if they cover additional text and do not fail validation. Spans are sorted by start, with ties
    broken by the order of ``PATTERNS``.

    A null or empty text has no spans, and long texts are never truncated. Rows are processed independently,
    including duplicates. Empty input gives empty output. Other columns are preserved, unless named ``spans``.
    """
    schema = "spans array<struct<kind string, start long, end long, learned boolean>>"
    return with_computed_columns(
        documents, [text_col], schema, partial(_find_pii_batch, tagger)
    )


def redact(documents: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. Null texts and all other columns are unchanged.
    """
    redacted = with_computed_columns(
        pack_columns(documents, text_col),
        ["text"],
        "text string",
        partial(_redact_batch, tagger),
    )
    return unpack_columns(redacted, documents.columns, text_col)
