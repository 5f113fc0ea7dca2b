"""Learn a decision list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples (the growing set), one condition at a time, using
FOIL information gain. It is then pruned to the prefix that performs best on the remaining third
(the pruning set). Covered examples are removed before the next rule is learned.

Each step is a single Spark aggregation that returns one histogram per feature. The examples are
never collected to the driver.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby
from operator import and_, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Log-scale bins: each upper bound is 2% above the lower bound, giving 116 bins per power of ten.
_BIN_RATIO = 1.02

# A single positive may be label noise. A fraction instead of a count would miss rare patterns.
_MIN_POSITIVES = 2


class Condition(NamedTuple):
    feature: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold}"

    def holds(self, features: Mapping[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with counts of the examples for which it is the first match."""

    conditions: tuple[Condition, ...]
    n_positive: int
    n_negative: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self, features: Mapping[str, Column]) -> Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


class _Cover(NamedTuple):
    """Counts of covered examples by split (growing or pruning) and label."""

    grow_positive: int
    grow_negative: int
    prune_positive: int
    prune_negative: int

    def plus(self, other: "_Cover") -> "_Cover":
        return _Cover(*(a + b for a, b in zip(self, other)))

    def minus(self, other: "_Cover") -> "_Cover":
        return _Cover(*(a - b for a, b in zip(self, other)))

    def gain_over(self, baseline: "_Cover") -> float:
        if not self.grow_positive:
            return 0.0
        return self.grow_positive * math.log2(
            self._grow_precision() / baseline._grow_precision()
        )

    def _grow_precision(self) -> float:
        return self.grow_positive / (self.grow_positive + self.grow_negative)

    def prune_precision(self) -> float:
        """Return the Laplace-smoothed precision on the pruning set (0.5 with no examples)."""
        return (self.prune_positive + 1) / (
            self.prune_positive + self.prune_negative + 2
        )


class _RuleStep(NamedTuple):
    gain: float
    margin: float
    condition: Condition
    cover: _Cover


def _compute_histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    positive = F.col("is_positive")
    pruning = F.col("is_for_pruning")
    filters = [
        ~pruning & positive,
        ~pruning & ~positive,
        pruning & positive,
        pruning & ~positive,
    ]
    unpivoted = examples.unpivot(
        ["is_positive", "is_for_pruning"], features, "feature", "value"
    )
    bins = unpivoted.groupBy("feature", F.floor(F.log(_BIN_RATIO, "value"))).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.array(*map(F.count_if, filters)).alias("cover"),
    )
    return sorted(bins.collect(), key=itemgetter("feature", "low"))


def _pick_round_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in candidates if abs(x - midpoint) <= tolerance and x < high), low
    )


def _iter_candidate_steps(histograms: list[Row]) -> Iterator[_RuleStep]:
    for feature, group in groupby(histograms, itemgetter("feature")):
        bins = list(group)
        *covers_below, total = accumulate(
            (_Cover(*row.cover) for row in bins), _Cover.plus
        )
        for cover_below, lower_bin, upper_bin in zip(covers_below, bins, bins[1:]):
            threshold = _pick_round_threshold(lower_bin.high, upper_bin.low)
            margin = 1 - lower_bin.high / upper_bin.low
            for is_above, cover in (
                (False, cover_below),
                (True, total.minus(cover_below)),
            ):
                condition = Condition(feature, is_above, threshold)
                yield _RuleStep(cover.gain_over(total), margin, condition, cover)


def _grow_rule(
    examples: DataFrame, features: Mapping[str, Column], max_conditions: int
) -> list[_RuleStep]:
    steps: list[_RuleStep] = []
    while len(steps) < max_conditions and (not steps or steps[-1].cover.grow_negative):
        best = max(
            _iter_candidate_steps(_compute_histograms(examples, list(features))),
            default=None,
        )
        if best is None or best.gain <= 0:
            break
        steps.append(best)
        examples = examples.where(best.condition.holds(features))
    return steps


def _prune_rule(steps: list[_RuleStep]) -> Rule | None:
    """Return the shortest prefix with the best pruning precision, or None if that is below 0.5."""
    best = max(steps, key=lambda step: step.cover.prune_precision(), default=None)
    if best is None or best.cover.prune_precision() < 0.5:
        return None
    return Rule(
        conditions=tuple(step.condition for step in steps[: steps.index(best) + 1]),
        n_positive=best.cover.grow_positive + best.cover.prune_positive,
        n_negative=best.cover.grow_negative + best.cover.prune_negative,
    )


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    *,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that match the positive examples and return them in evaluation order.

    ``examples`` must be a materialized table with boolean ``is_positive`` and ``is_for_pruning``
    columns and non-null, non-negative double feature columns. Training stops at the first rule
    whose precision is below ``min_precision`` or that covers only one positive, regardless of
    dataset size. No rules are returned unless both labels are present.
    """
    columns = {name: F.col(name) for name in features}
    rules: list[Rule] = []
    while len(rules) < max_rules and (
        rule := _prune_rule(_grow_rule(examples, columns, max_conditions))
    ):
        n_covered = rule.n_positive + rule.n_negative
        if rule.n_positive < max(_MIN_POSITIVES, min_precision * n_covered):
            break
        rules.append(rule)
        examples = examples.where(~rule.holds(columns))
    return rules
