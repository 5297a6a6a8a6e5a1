"""Learn a decision list of threshold rules by sequential covering (Fürnkranz and Widmer, 1994).

Rules are selected using counts that Spark aggregates over all labelled rows.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.llm.frames import settle

# Candidate thresholds lie between log-scale bins with this base. Histogram size is therefore
# bounded by the range of doubles, regardless of the row count.
_BIN_FACTOR = 1.05


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        """Return the condition as a predicate that is false for null or NaN feature values."""
        value = F.nanvl(F.col(self.feature).cast("double"), F.lit(None))
        predicate = value > self.threshold if self.above else value <= self.threshold
        return F.coalesce(predicate, F.lit(False))

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects rows matching all of its conditions."""

    conditions: tuple[Condition, ...] = ()

    def covers(self) -> Column:
        return reduce(
            operator.and_, (cond.holds() for cond in self.conditions), F.lit(True)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression returning the first matching rule's text, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.covers(), str(rule)), rules, case_expr
    )


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    is_bad: Column,
    *,
    max_rules: int = 12,
    max_conditions: int = 3,
    min_precision: float = 0.75,
) -> list[Rule]:
    """Learn rules that reject bad examples, with the most informative rule first.

    Each rule is grown on two thirds of the rows by adding the condition with the highest
    information gain, then pruned to the prefix that performs best on the remaining third.
    Covered rows are excluded from later iterations. Training stops at the first rule whose
    smoothed precision on the pruning set is below ``min_precision``.

    Rows with a null label are ignored. Rows with identical features go to the same split, so
    duplicates cannot leak between splits. Ties go to the earlier feature and the lower threshold.
    No rules are learned unless there are both good and bad examples.
    """
    is_pruning = F.pmod(F.xxhash64(*features), F.lit(3)) == 0
    df = examples.select(*features, is_bad.alias("_bad"), is_pruning.alias("_pruning"))
    df = settle(df.filter(F.isnotnull("_bad")).hint("rebalance"))
    rules: list[Rule] = []
    while len(rules) < max_rules:
        uncovered_df = df.filter(F.isnull(first_match(rules)))
        grown_rule = _grow_rule(
            uncovered_df.filter(~F.col("_pruning")), features, max_conditions
        )
        if not grown_rule.conditions:
            break
        rule, precision = _prune_rule(uncovered_df.filter("_pruning"), grown_rule)
        if precision < min_precision:
            break
        rules.append(rule)
    return rules


def _grow_rule(df: DataFrame, features: Sequence[str], max_conditions: int) -> Rule:
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        candidates = _generate_candidate_conditions(
            _compute_histograms(df.filter(rule.covers()), features), features
        )
        gain, condition, n_good = max(
            candidates, key=operator.itemgetter(0), default=(0, None, 0)
        )
        if gain <= 0:
            break
        rule = Rule((*rule.conditions, condition))
        if not n_good:
            break
    return rule


def _prune_rule(df: DataFrame, rule: Rule) -> tuple[Rule, float]:
    """Return the most accurate rule prefix (shortest on ties) and its smoothed precision."""
    prefixes = [Rule(rule.conditions[: end + 1]) for end in range(len(rule.conditions))]
    is_bad = F.col("_bad")
    counts = df.agg(
        *(
            F.array(*(F.count_if(p.covers() & label) for label in (is_bad, ~is_bad)))
            for p in prefixes
        )
    ).first()
    best_rule, (true_pos, false_pos) = max(
        zip(prefixes, counts), key=lambda pair: pair[1][0] - pair[1][1]
    )
    return best_rule, (true_pos + 1) / (true_pos + false_pos + 2)


def _compute_histograms(df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Collect the ``low``/``high`` values and ``bad``/``good`` row counts per feature and bin."""
    values = F.array(
        *(F.nanvl(F.col(name).cast("double"), F.lit(None)) for name in features)
    )
    return (
        df.select("_bad", F.posexplode(values).alias("feature", "value"))
        .groupBy(
            "feature", F.signum("value"), F.floor(F.log(_BIN_FACTOR, F.abs("value")))
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count_if("_bad").alias("bad"),
            F.count_if(~F.col("_bad")).alias("good"),
        )
        .collect()
    )


def _generate_candidate_conditions(
    bins: list[Row], features: Sequence[str]
) -> Iterator[tuple[float, Condition, int]]:
    """Yield (gain, condition, good rows covered) for thresholds midway between adjacent bins."""
    by_feature = operator.attrgetter("feature")
    for feature_idx, group in groupby(sorted(bins, key=by_feature), by_feature):
        histogram = list(group)
        base_rate = sum(b.bad for b in histogram) / sum(
            b.bad + b.good for b in histogram
        )
        histogram = sorted(
            (b for b in histogram if b.low is not None), key=lambda b: b.low
        )
        total_bad = sum(b.bad for b in histogram)
        total_good = sum(b.good for b in histogram)
        bad_below = good_below = 0
        for lower, upper in pairwise(histogram):
            bad_below = bad_below + lower.bad
            good_below = good_below + lower.good
            midpoint = lower.high / 2 + upper.low / 2
            threshold = midpoint if lower.high <= midpoint < upper.low else lower.high
            split_counts = (bad_below, good_below), (
                total_bad - bad_below,
                total_good - good_below,
            )
            for above, (n_bad, n_good) in zip((False, True), split_counts):
                if n_bad:
                    gain = n_bad * math.log2(n_bad / (n_bad + n_good) / base_rate)
                    yield gain, Condition(
                        features[feature_idx], above, threshold
                    ), n_good
