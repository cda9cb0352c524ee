"""Learn a decision list of rejection rules by sequential covering (Cohen, 1995), using only Spark built-ins.

A rule is a conjunction of feature thresholds. It is grown on two thirds of the labelled rows
using FOIL gain and pruned on the remaining third. The rows it covers are then removed, and the
next rule is learned from the rest. Each step runs one aggregation over all labelled rows and
collects only a fixed-size histogram to the driver.
"""

import json
import logging
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    nanvl,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from jobloom.llm.columns import let, record, materialize_compressed_with
from jobloom.llm.text_statistics import (
    fails_base_filter,
    text_features,
    text_statistics,
)
from jobloom.sources import storage

log = logging.getLogger(__name__)

# The E12 series of preferred numbers gives readable thresholds across many orders of magnitude.
_E12_SERIES = (1.0, 1.2, 1.5, 1.8, 2.2, 2.7, 3.3, 3.9, 4.7, 5.6, 6.8, 8.2)
THRESHOLDS = tuple(
    float(f"{mantissa}e{exponent}")
    for exponent in range(-3, 6)
    for mantissa in _E12_SERIES
)

# Values of the "kind" column, which encodes a row's split (grow or prune) and label (good or bad).
_GROW_GOOD, _GROW_BAD, _PRUNE_GOOD, _PRUNE_BAD = range(4)

Features = Mapping[str, Column]


def _number(feature: Column) -> Column:
    """Cast a feature to double, replacing null and NaN with 0."""
    return coalesce(nanvl(feature.cast("double"), lit(0.0)), lit(0.0))


class Condition(NamedTuple):
    """A threshold predicate: ``feature >= threshold`` or ``feature < threshold``."""

    feature: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:g}"

    def holds(self, features: Features) -> Column:
        return (_number(features[self.feature]) >= self.threshold) == self.at_least


Rule = tuple[Condition, ...]


def _matches(rule: Rule, features: Features) -> Column:
    return reduce(and_, (condition.holds(features) for condition in rule), lit(True))


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row is rejected by the first matching rule, or kept if none match."""

    rules: tuple[Rule, ...] = ()

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"reject if {_format_rule(rule)}" for rule in self.rules),
                "otherwise keep",
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules to a new JSON file so they can be reviewed, edited and version-controlled."""
        if storage.exists(spark, path):
            raise FileExistsError(path)
        rules = [[condition._asdict() for condition in rule] for rule in self.rules]
        storage.write_text_file(spark, path, json.dumps({"reject_if": rules}, indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DecisionList":
        """Load rules from a JSON file in the format written by ``save``."""
        rules = json.loads(storage.read_text_file(spark, path))["reject_if"]
        return cls(
            tuple(tuple(Condition(**condition) for condition in rule) for rule in rules)
        )

    def rejection(self, features: Features) -> Column:
        """Build a single CASE expression that returns the first matching rule as a string, or null if none match."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(_matches(rule, features), _format_rule(rule))
        return case_expr


def _bin_sql(low: int = 0, high: int = len(THRESHOLDS)) -> str:
    """Build a SQL binary search for the bin index of ``value``: the number of thresholds at or below it."""
    if low == high:
        return str(low)
    middle = (low + high) // 2
    return f"IF(value < {THRESHOLDS[middle]!r}D, {_bin_sql(low, middle)}, {_bin_sql(middle + 1, high)})"


def _coverage(
    df: DataFrame, feature_names: list[str]
) -> tuple[Counter, dict[Condition, Counter]]:
    """Count rows by ``kind``, both overall and for each candidate condition."""
    histograms = [
        [Counter() for _ in range(len(THRESHOLDS) + 1)] for _ in feature_names
    ]
    values = df.select("kind", posexplode("values").alias("feature", "value"))
    for feature, bin_index, kind, count in (
        values.groupBy("feature", expr(_bin_sql()), "kind").count().collect()
    ):
        histograms[feature][bin_index][kind] = count
    total = sum(histograms[0], Counter())
    coverage = {}
    for name, histogram in zip(feature_names, histograms):
        for threshold, below in zip(THRESHOLDS, accumulate(histogram)):
            (
                coverage[Condition(name, False, threshold)],
                coverage[Condition(name, True, threshold)],
            ) = (below, total - below)
    return total, coverage


def _best_condition(
    total: Counter, coverage: dict[Condition, Counter]
) -> Condition | None:
    """Return the condition with the highest positive FOIL gain, or None if there is none.

    Ties go to the median threshold of the feature and direction with the most tied thresholds.
    """

    def log_precision(counts: Counter) -> float:
        return math.log2(counts[_GROW_BAD] / (counts[_GROW_BAD] + counts[_GROW_GOOD]))

    gains = {
        condition: counts[_GROW_BAD] * (log_precision(counts) - log_precision(total))
        for condition, counts in coverage.items()
        if counts[_GROW_BAD]
    }
    max_gain = max(gains.values(), default=0)
    tied_groups = {}
    for condition in (
        condition for condition, gain in gains.items() if gain == max_gain > 0
    ):
        tied_groups.setdefault((condition.feature, condition.at_least), []).append(
            condition
        )
    largest_group = max(tied_groups.values(), key=len, default=[None])
    return largest_group[len(largest_group) // 2]


def _learn_next_rule(
    df: DataFrame, features: Features, max_conditions: int
) -> tuple[Rule, Counter]:
    """Grow a rule until it covers no good rows, then prune it to the version that scores best on the pruning set."""
    rule, candidates = (), []
    while len(rule) < max_conditions and (
        not candidates or candidates[-1][1][_GROW_GOOD]
    ):
        total, coverage = _coverage(df.filter(_matches(rule, features)), list(features))
        if (condition := _best_condition(total, coverage)) is None:
            break
        rule = (
            *(existing for existing in rule if existing[:2] != condition[:2]),
            condition,
        )
        candidates.append((rule, coverage[condition]))

    def score_candidate(candidate: tuple[Rule, Counter]) -> tuple[int, int]:
        counts = candidate[1]
        return (
            counts[_PRUNE_BAD] - counts[_PRUNE_GOOD],
            counts[_GROW_BAD] - counts[_GROW_GOOD],
        )

    return max(candidates, key=score_candidate, default=((), Counter()))


def learn_decision_list(
    labelled: DataFrame,
    features: Features,
    label_col: str = "quality",
    max_conditions: int = 4,
    min_support: float = 0.005,
) -> DecisionList:
    """Learn rules that reject rows where ``label_col`` is 0 and keep rows where it is 1.

    Training stops at the first rule that has more false than true positives on the pruning set, or whose net error
    reduction is below two or below ``min_support`` times the number of bad rows. Features should be non-negative.

    Rows with null or other labels are ignored, and duplicates are counted separately. The split is based on a hash of
    the features, so the rules do not depend on ids or row order. With no bad rows, the list is empty and keeps all rows.
    """
    values = array(*map(_number, features.values()))
    df = labelled.filter(col(label_col).isin(0, 1)).select(
        values.alias("values"), (col(label_col) == 0).alias("bad")
    )
    split = when(pmod(xxhash64("values"), lit(3)) == 0, _PRUNE_GOOD).otherwise(
        _GROW_GOOD
    )
    df, (n_bad,) = materialize_compressed_with(
        df.withColumn("kind", split + col("bad").cast("int")), count_if("bad")
    )
    feature_cols = {name: col("values")[index] for index, name in enumerate(features)}
    rules = []
    while True:
        rule, counts = _learn_next_rule(df, feature_cols, max_conditions)
        error_reduction = (
            counts[_GROW_BAD]
            + counts[_PRUNE_BAD]
            - counts[_GROW_GOOD]
            - counts[_PRUNE_GOOD]
        )
        if (
            error_reduction < max(2, min_support * n_bad)
            or counts[_PRUNE_GOOD] > counts[_PRUNE_BAD]
        ):
            return DecisionList(tuple(rules))
        log.info("reject if %s: %d errors fewer", _format_rule(rule), error_reduction)
        rules.append(rule)
        df = df.filter(~_matches(rule, feature_cols))


def verdict(statistics: Column, rules: DecisionList) -> Column:
    """Evaluate text statistics into a struct of ``base_failed``, ``rejected_by`` (the matching rule) and ``kept``."""
    base_failed = fails_base_filter(statistics)
    rejected_by = rules.rejection(text_features(statistics))
    return record(
        base_failed=base_failed,
        rejected_by=rejected_by,
        kept=~base_failed & rejected_by.isNull(),
    )


def judge_documents(
    documents: DataFrame, rules: DecisionList, output: str = "verdict"
) -> DataFrame:
    """Add the ``verdict`` for the full ``text`` as column ``output``, replacing any existing column of that name.

    All rows are preserved regardless of id, along with their other columns. Null or empty text fails the base filter.
    """
    return documents.withColumn(
        output,
        let(text_statistics("text"), lambda statistics: verdict(statistics, rules)),
    )
