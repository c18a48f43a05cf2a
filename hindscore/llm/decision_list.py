"""Ordered threshold rules, learned by sequential covering.

Each rule is grown by information gain and pruned on a holdout set, as in Cohen, "Fast Effective
Rule Induction" (1995). The rows it covers are removed before the next rule is learned.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Number of standard errors by which a rule's precision must exceed 0.5.
WILSON_Z_SCORE = 2.0
# Candidate thresholds come from this many quantiles of a feature, plus the same number of its widest gaps.
N_THRESHOLDS = 64


class Condition(NamedTuple):
    """The predicate ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        """Render the condition as Spark SQL."""
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]
Features = dict[str, np.ndarray]


def first_match_sql(rules: Sequence[Rule]) -> str:
    """Build a Spark ``CASE`` expression for the 1-based index of the first matching rule, or null if none match."""
    branches = [
        f"WHEN {' AND '.join(condition.sql() for condition in rule)} THEN {n}"
        for n, rule in enumerate(rules, 1)
    ]
    return "\n".join(["CASE", *branches, "END"]) if rules else "CAST(NULL AS INT)"


def _covered_rows(rule: Rule, features: Features, rows: np.ndarray) -> np.ndarray:
    for name, above, threshold in rule:
        rows = rows[(features[name][rows] > threshold) == above]
    return rows


def _wilson_lower_bound(labels: np.ndarray) -> float:
    """Return the lower bound of the Wilson score interval for the proportion of positive labels."""
    n = len(labels)
    k = labels.sum()
    z = WILSON_Z_SCORE
    return (
        (k + z * z / 2 - z * np.sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z)
        if n
        else 0.0
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint of an interval to few significant digits, to keep rules readable."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        float(low),
    )


def _best_condition(
    features: Features, target: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain on ``rows``, or None if no gain is positive."""
    best, best_gain = None, 1e-9
    n_positives = target[rows].sum()
    base_log_precision = np.log2(target[rows].mean())
    for name, column in features.items():
        order = rows[np.argsort(column[rows], kind="stable")]
        values = column[order]
        cum_positives = np.cumsum(target[order])
        gaps = np.diff(values)
        splits = np.flatnonzero(gaps > 0)
        if not len(splits):
            continue
        splits = np.union1d(
            splits[:: max(1, len(splits) // N_THRESHOLDS)],
            splits[np.argsort(gaps[splits])[-N_THRESHOLDS:]],
        )
        sides = {
            True: (n_positives - cum_positives[splits], len(rows) - splits - 1),
            False: (cum_positives[splits], splits + 1),
        }
        for above, (positives, sizes) in sides.items():
            # Break ties in favor of the widest margin, which is the most robust.
            gains = (
                positives
                * (np.log2(np.maximum(positives, 1) / sizes) - base_log_precision)
                * (1 + 1e-6 * gaps[splits] / gaps.sum())
            )
            if gains.max() > best_gain:
                split = splits[gains.argmax()]
                best = Condition(
                    name, above, _rounded_midpoint(values[split], values[split + 1])
                )
                best_gain = gains.max()
    return best


def _grow_rule(features: Features, target: np.ndarray, rows: np.ndarray) -> Rule:
    rule: Rule = ()
    while target[rows].any() and (condition := _best_condition(features, target, rows)):
        rule = (*rule, condition)
        rows = _covered_rows((condition,), features, rows)
    return rule


def _prune(
    rule: Rule, features: Features, target: np.ndarray, rows: np.ndarray
) -> Rule:
    """Return the shortest rule prefix that maximizes true positives minus false positives on holdout rows."""

    def score_prefix(prefix: Rule) -> int:
        labels = target[_covered_rows(prefix, features, rows)]
        return 2 * labels.sum() - len(labels)

    best = max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
    # A later bound on the same side of a feature is tighter, and replaces the earlier one.
    return tuple(
        {(condition.feature, condition.above): condition for condition in best}.values()
    )


def learn_rules(features: Features, target: np.ndarray) -> list[Rule]:
    """Learn rules that match the rows where ``target`` is true. Rows must be in random order.

    Every third row is held out for pruning. Learning stops at the first rule whose precision is not
    significantly above 0.5, so label noise adds no rules. Empty input returns no rules.
    """
    rules, rows = [], np.arange(len(target))
    while unpruned_rule := _grow_rule(features, target, rows[rows % 3 > 0]):
        holdout = rows[rows % 3 == 0]
        rule = _prune(unpruned_rule, features, target, holdout)
        covered = _covered_rows(rule, features, rows)
        holdout_labels = target[_covered_rows(rule, features, holdout)]
        if _wilson_lower_bound(
            target[covered]
        ) <= 0.5 or 2 * holdout_labels.sum() <= len(holdout_labels):
            break
        rules.append(rule)
        rows = np.setdiff1d(rows, covered)
    return rules
