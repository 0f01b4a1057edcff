"""Declarative data quality checks: not_null, unique, accepted_values and relationships.

The not_null and relationships checks are row-level and share one scan per table, filtered to the
failing rows. The unique and accepted_values checks group by the checked columns; checks of the same
kind share a shuffle when their column types match.
"""

import operator
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.operators.joins import with_lookup_columns
from promolake.session import create_local_dataframe

_ROW_LEVEL_TESTS = ("not_null", "relationships")


@dataclass(frozen=True)
class Check:
    """A data quality check on a model's columns. Create it with one of the four factory functions below."""

    test_name: str
    model: str
    columns: tuple[str, ...]
    accepted: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None


def not_null(model: str, column: str) -> Check:
    """Create a check that counts one failure per row where the column is null."""
    return Check("not_null", model, (column,))


def unique(model: str, *columns: str) -> Check:
    """Create a check that counts one failure per duplicated key. Nulls count as values only in composite keys."""
    return Check("unique", model, columns)


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    """Create a check that counts one failure per distinct value not in `values`. Nulls are ignored."""
    return Check("accepted_values", model, (column,), accepted=tuple(values))


def relationships(
    model: str, column: str, parent_model: str, parent_column: str
) -> Check:
    """Create a foreign key check that counts one failure per orphan row. Column types must match; nulls are ignored."""
    return Check(
        "relationships", model, (column,), parent=(parent_model, parent_column)
    )


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one row for each: model, column_name, test_name, failures and passed."""
    failures = reduce(
        DataFrame.union,
        [*_find_failing_rows(models, checks), *_find_failing_values(models, checks)],
    )
    failure_counts = failures.groupBy("check_no").agg(F.count("*").alias("failures"))
    checks_df = create_local_dataframe(
        failure_counts.sparkSession,
        [
            (idx, check.model, ",".join(check.columns), check.test_name)
            for idx, check in enumerate(checks)
        ],
        "check_no int, model string, column_name string, test_name string",
    )
    # Safe to broadcast: `failure_counts` has at most one row per check.
    return (
        checks_df.join(F.broadcast(failure_counts), "check_no", "left")
        .select(
            "model",
            "column_name",
            "test_name",
            F.zeroifnull("failures").alias("failures"),
        )
        .withColumn("passed", F.col("failures") == 0)
    )


def _find_failing_rows(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> Iterator[DataFrame]:
    """Yield a DataFrame per model with one `check_no` row for each not_null or relationships violation."""
    checks_by_model = defaultdict(dict)
    for check_no, check in enumerate(checks):
        if check.test_name in _ROW_LEVEL_TESTS:
            checks_by_model[check.model][check_no] = check
    for model, model_checks in checks_by_model.items():
        df = _with_parent_flags(
            models,
            model,
            {idx: check for idx, check in model_checks.items() if check.parent},
        )
        fail_conditions = {
            idx: (
                F.isnotnull(*check.columns) & F.isnull(f"_parent_{idx}")
                if check.parent
                else F.isnull(*check.columns)
            )
            for idx, check in model_checks.items()
        }
        failed_checks = F.array_remove(
            F.array(
                *[
                    F.when(cond, idx).otherwise(-1)
                    for idx, cond in fail_conditions.items()
                ]
            ),
            -1,
        )
        yield df.filter(reduce(operator.or_, fail_conditions.values())).select(
            F.explode(failed_checks).alias("check_no")
        )


def _with_parent_flags(
    models: Mapping[str, DataFrame], model: str, checks: Mapping[int, Check]
) -> DataFrame:
    """Add a `_parent_<check_no>` flag per relationships check: true if the key exists in the parent, otherwise null."""
    df = models[model]
    checks_by_type = defaultdict(dict)
    for check_no, check in checks.items():
        checks_by_type[df.schema[check.columns[0]].dataType][
            f"_parent_{check_no}"
        ] = check
    for same_type_checks in checks_by_type.values():
        parent_keys = [
            models[fk_check.parent[0]]
            .select(F.lit(name), fk_check.parent[1], F.lit(True))
            .toDF("list", "key", "found")
            for name, fk_check in same_type_checks.items()
        ]
        lookups = {
            name: (name, F.col(*fk_check.columns))
            for name, fk_check in same_type_checks.items()
        }
        df = with_lookup_columns(
            df,
            reduce(DataFrame.union, parent_keys).filter("key IS NOT NULL").distinct(),
            lookups,
        )
    return df


def _find_failing_values(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> Iterator[DataFrame]:
    """Yield DataFrames with one `check_no` row for each value that fails a unique or accepted_values check."""
    dfs_by_test_and_types = defaultdict(list)
    for check_no, check in enumerate(checks):
        df = models[check.model]
        if check.test_name == "accepted_values":
            df = df.filter(~F.col(*check.columns).isin(*check.accepted))
        elif check.test_name == "unique" and len(check.columns) == 1:
            df = df.filter(F.isnotnull(*check.columns))
        if check.test_name not in _ROW_LEVEL_TESTS:
            types = tuple(
                models[check.model].schema[name].dataType for name in check.columns
            )
            dfs_by_test_and_types[check.test_name, types].append(
                df.select(F.lit(check_no).alias("check_no"), *check.columns)
            )
    for (test_name, _), dfs in dfs_by_test_and_types.items():
        values_df = reduce(DataFrame.union, dfs)
        value_counts = values_df.groupBy(*values_df.columns).agg(
            F.count("*").alias("_n_rows")
        )
        yield value_counts.filter(
            F.col("_n_rows") > (1 if test_name == "unique" else 0)
        ).select("check_no")
