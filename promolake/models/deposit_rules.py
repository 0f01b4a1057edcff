"""Interpretable call targeting rules, derived from the leaves of a shallow decision tree."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.functions.rows import cumulative_share
from promolake.models.deposit_features import CLIENT_FEATURES, get_labelled_calls
from promolake.session import checkpoint_reliably
from promolake.sources import inputs

MAX_CONDITIONS = 3
MIN_SHARE_OF_PARENT = 0.02

# Chi-squared critical value at p = 0.001 with one degree of freedom.
MIN_CHI_SQUARED = 10.83


class Condition(NamedTuple):
    feature: str
    value: str
    holds: bool

    def __str__(self) -> str:
        return f"{self.feature} {'is' if self.holds else 'is not'} '{self.value}'"


Rule = tuple[Condition, ...]


def learn_rules(
    segment_counts: DataFrame, max_conditions: int = MAX_CONDITIONS
) -> list[Rule]:
    """Learn mutually exclusive rules that cover every client. Each tree level aggregates `segment_counts` once."""
    rules: list[Rule] = [()]
    for _ in range(max_conditions):
        splits = {
            row.rule_no: row.best
            for row in _find_best_splits(segment_counts, rules).collect()
        }
        if not splits:
            break
        unsplit_rules = [
            rule for rule_no, rule in enumerate(rules) if rule_no not in splits
        ]
        rules = unsplit_rules + [
            (*rules[rule_no], Condition(best_split.feature, best_split.value, holds))
            for rule_no, best_split in sorted(splits.items())
            for holds in (True, False)
        ]
    return rules


def build_targeting_rules(
    calls: DataFrame, max_conditions: int = MAX_CONDITIONS
) -> DataFrame:
    """Return the rules in priority order, with their deposit rates on the training and test splits.

    `share_of_calls` and `share_of_deposits` are cumulative, up to and including each rule.
    """
    segment_counts = checkpoint_reliably(
        get_labelled_calls(calls)
        .groupBy(*CLIENT_FEATURES, "data_split")
        .agg(F.count("*").alias("n_calls"), F.sum("label").alias("n_deposits"))
    )
    rules = learn_rules(
        segment_counts.filter(F.col("data_split") == "train"), max_conditions
    )
    rule_descriptions = F.lit(
        [" and ".join(map(str, rule)) or "every client" for rule in rules]
    )

    def sum_for_split(column: str, data_split: str) -> Column:
        return F.sum(
            F.when(F.col("data_split") == data_split, F.col(column)).otherwise(0)
        )

    # The unpartitioned windows are safe because there is only one row per rule.
    priority_order = [F.desc("deposit_rate"), "rule"]
    return (
        segment_counts.groupBy(rule_descriptions[_rule_number(rules)].alias("rule"))
        .agg(
            sum_for_split("n_calls", "train").alias("n_calls"),
            sum_for_split("n_deposits", "train").alias("n_deposits"),
            F.try_divide(
                sum_for_split("n_deposits", "train"), sum_for_split("n_calls", "train")
            ).alias("deposit_rate"),
            sum_for_split("n_calls", "test").alias("test_calls"),
            F.try_divide(
                sum_for_split("n_deposits", "test"), sum_for_split("n_calls", "test")
            ).alias("test_deposit_rate"),
        )
        .select(
            F.row_number().over(Window.orderBy(*priority_order)).alias("rank_no"),
            "*",
            cumulative_share("n_calls", priority_order).alias("share_of_calls"),
            cumulative_share("n_deposits", priority_order).alias("share_of_deposits"),
        )
    )


def deposit_targeting_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to eight rules of at most three conditions each, ranked by descending deposit rate."""
    return build_targeting_rules(inputs.DEPOSIT_CALLS.read(spark, data_dir))


def _rule_number(rules: list[Rule]) -> Column:
    def build_predicate(rule: Rule) -> Column:
        predicates = (
            (F.col(condition.feature) == condition.value) == condition.holds
            for condition in rule
        )
        return reduce(operator.and_, predicates, F.lit(True))

    return F.coalesce(
        *[F.when(build_predicate(rule), rule_no) for rule_no, rule in enumerate(rules)]
    )


def _find_best_splits(segment_counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return the feature value with the highest chi-squared statistic for each rule that can be split."""
    counts = (
        segment_counts.withColumn("rule_no", _rule_number(rules))
        .unpivot(
            ["rule_no", "n_calls", "n_deposits"],
            list(CLIENT_FEATURES),
            "feature",
            "value",
        )
        .groupBy("rule_no", "feature", "value")
        .agg(F.sum("n_calls").alias("n_calls"), F.sum("n_deposits").alias("n_deposits"))
    )
    # Small enough to broadcast: one row per rule and feature.
    parent_stats = counts.groupBy("rule_no", "feature").agg(
        F.sum("n_calls").alias("parent_calls"),
        (F.sum("n_deposits") / F.sum("n_calls")).alias("parent_rate"),
    )
    share = F.col("n_calls") / F.col("parent_calls")
    rate = F.col("parent_rate")
    residual = F.col("n_deposits") - F.col("n_calls") * rate
    chi_squared = F.round(
        F.try_divide(
            residual * residual, F.col("n_calls") * (1 - share) * rate * (1 - rate)
        ),
        6,
    )
    return (
        counts.join(F.broadcast(parent_stats), ["rule_no", "feature"])
        .filter(
            share.between(MIN_SHARE_OF_PARENT, 1 - MIN_SHARE_OF_PARENT)
            & (chi_squared >= MIN_CHI_SQUARED)
        )
        .groupBy("rule_no")
        .agg(F.max(F.struct(chi_squared, "feature", "value")).alias("best"))
    )
