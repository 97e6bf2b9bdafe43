"""Ordered threshold rules, learned by sequential covering and applied as a Spark ``CASE``.

Each rule is grown on two thirds of the examples that are still uncovered and pruned on the other
third, as in Cohen, "Fast Effective Rule Induction" (1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PRECISION = 0.8
MIN_SUPPORT = 2


@dataclass(frozen=True)
class Condition:
    feature: str
    is_above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a pandas DataFrame or a mapping of Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Return the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: pd.DataFrame, labels: np.ndarray, min_precision: float = MIN_PRECISION
) -> list[Rule]:
    """Learn rules that cover the positive examples. Empty or single-class input yields no rules.

    Learning stops at the first rule whose precision is below ``min_precision``, or that covers
    fewer than ``MIN_SUPPORT`` positive examples per condition.
    """
    rules = []
    while labels.any() and not labels.all():
        rank_in_class = np.where(labels, labels.cumsum(), (~labels).cumsum())
        held_out = rank_in_class % 3 == 0
        conditions = _grow_rule(features[~held_out], labels[~held_out])
        if not conditions:
            break
        rule = _prune_rule(conditions, features[held_out], labels[held_out])
        covered = rule.holds(features).to_numpy()
        covered_labels = labels[covered]
        held_out_labels = labels[covered & held_out]
        if (
            covered_labels.sum() < MIN_SUPPORT * len(rule.conditions)
            or covered_labels.mean() < min_precision
            or 2 * held_out_labels.sum() < len(held_out_labels)
        ):
            break
        rules.append(rule)
        features = features[~covered]
        labels = labels[~covered]
    return rules


def _grow_rule(features: pd.DataFrame, labels: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until the rule covers only positive examples."""
    conditions = []
    while not labels.all():
        splits = (
            _best_split(name, features[name].to_numpy(), labels, is_above)
            for name in features
            for is_above in (True, False)
        )
        (gain, _), condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features).to_numpy()
        features, labels = features[covered], labels[covered]
    return tuple(conditions)


def _best_split(
    name: str, values: np.ndarray, labels: np.ndarray, is_above: bool
) -> tuple[tuple[float, float], Condition | None]:
    """Find the threshold with the highest FOIL gain, at the midpoint of two adjacent values.

    The score is (gain, margin), where the relative margin between those values breaks ties.
    """
    order = np.argsort(-values if is_above else values, kind="stable")
    values = values[order]
    positives = labels[order].cumsum()
    splits = np.flatnonzero((values[1:] != values[:-1]) & (positives[:-1] > 0))
    if not len(splits):
        return (0.0, 0.0), None
    gains = positives[splits] * np.log2(
        positives[splits] / (splits + 1) / labels.mean()
    )
    best_index = splits[gains.argmax()]
    included, excluded = values[best_index : best_index + 2].tolist()
    margin = abs(included - excluded) / (abs(included) + abs(excluded))
    return (gains.max(), margin), Condition(name, is_above, (included + excluded) / 2)


def _prune_rule(
    conditions: tuple[Condition, ...], features: pd.DataFrame, labels: np.ndarray
) -> Rule:
    """Prune to the shortest prefix of ``conditions`` with the best score on held-out examples."""

    def score(rule: Rule) -> float:
        covered_labels = labels[rule.holds(features).to_numpy()]
        return (2 * covered_labels.sum() - len(covered_labels)) / (
            len(covered_labels) + 2
        )

    return max(
        (Rule(conditions[:length]) for length in range(1, len(conditions) + 1)),
        key=score,
    )
