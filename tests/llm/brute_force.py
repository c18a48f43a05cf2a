"""Brute-force reference implementations in plain Python, independent of the operators' algorithms."""

import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_text_statistics(text: str | None) -> tuple:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(trigrams := sliding_windows(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def passes_luhn(number: str) -> bool:
        doubled = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    ]
    if not re.search("[0-9@]", text or ""):
        return []
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def contamination(
    documents: list[tuple], benchmark_items: list[tuple], width: int = 10
) -> list[tuple]:
    """Return each document's id, word count, contaminated word count and sorted matching benchmark item ids."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for ngram in sliding_windows(words, min(width, len(words))) if words else []:
            item_ids_by_ngram.setdefault(ngram, set()).add(
                "" if item_id is None else str(item_id)
            )
    result = []
    for doc_id, text in documents:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        result.append((doc_id, len(words), len(matched_positions), sorted(matched_ids)))
    return result


def find_duplicate_classes(documents: list[tuple]) -> list[tuple]:
    """Cluster by all-pairs Jaccard similarity; return (id, shingle count, min id in cluster, is representative)."""
    words_by_id = {
        doc_id: split_words(lowercase_ascii(text)) for doc_id, text in documents
    }
    shingle_sets = {
        doc_id: set(
            map(" ".join, sliding_windows(words, min(5, len(words))) if words else [])
        )
        for doc_id, words in words_by_id.items()
    }
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)):
            n_shared = len(left & right)
            if 100 * n_shared >= 75 * (len(left) + len(right) - n_shared):
                min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
                parent[max_root] = min_root
    return sorted(
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets.items()
    )


def remove_repeated_spans(documents: list[tuple], width: int = 20) -> list[tuple]:
    """Return (id, word count, removed word count, space-joined remaining words). Documents must be sorted by id."""
    seen, result = set(), []
    for doc_id, text in documents:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(sliding_windows(words, width)):
            if ngram in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return result


def compute_mix_targets(
    sizes: dict,
    weight_cycle: tuple = (3, 1, 2),
    budget_ratio: Fraction = Fraction(3, 2),
    max_epochs: int = 2,
) -> dict:
    """Compute each source's target word count, redistributing the excess until no source exceeds its epoch cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)]
        for i, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, budget_ratio * sum(sizes.values())
    while weights:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source
            for source, allocation in allocations.items()
            if allocation > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets
