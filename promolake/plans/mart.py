"""Data mart definition: measures aggregated from the staged facts by a set of grouping keys.

Marts are declared as SQL expressions, so one definition can be published as a permanent view or
computed as a DataFrame.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from promolake.operators.members import with_member_names
from promolake.plans.staging import get_dimensions_for_columns
from promolake.sources.warehouse import Warehouse

# Standard campaign durations in days, mapped to their bucket labels.
DURATION_BUCKETS = {15: "Short", 30: "Medium", 45: "Long", 60: "Extra-long"}

_BUCKET_CASES = " ".join(
    f"WHEN {days} THEN '{bucket}'" for days, bucket in DURATION_BUCKETS.items()
)
_DERIVED_KEYS = {
    "month_date": "trunc(date, 'month')",
    "duration_bucket": f"CASE duration {_BUCKET_CASES} ELSE 'Undefined' END",
}


class PreAggregation(NamedTuple):
    """A first-stage aggregation, grouped by a mart's keys plus `also_by`, from which its measures are computed."""

    also_by: str
    columns: Mapping[str, str]


@dataclass(frozen=True)
class Mart:
    """An aggregate mart. `measures` maps output columns to SQL aggregates; `order_by` holds SQL sort keys."""

    name: str
    keys: tuple[str, ...]
    measures: Mapping[str, str]
    order_by: tuple[str, ...]
    subtotals: PreAggregation | None = None

    def query(self, staged: str) -> str:
        """Build the mart's unordered SQL query over a relation of staged facts."""
        key_exprs = {key: _DERIVED_KEYS.get(key, key) for key in self.keys}
        if self.subtotals is None:
            return _build_aggregation_sql(staged, key_exprs, self.measures)
        pre_agg_sql = _build_aggregation_sql(
            staged,
            {**key_exprs, "subgroup": self.subtotals.also_by},
            self.subtotals.columns,
        )
        return _build_aggregation_sql(
            f"({pre_agg_sql})", {key: key for key in self.keys}, self.measures
        )

    def compute(self, facts: DataFrame, members: DataFrame) -> DataFrame:
        """Compute the sorted mart directly from the star schema, joining only the dimensions in its keys.

        The grouping keys act as tiebreakers: without them, all tied rows would be sorted by a single task.
        """
        staged = with_member_names(
            facts, members, get_dimensions_for_columns(self.keys)
        )
        sort_keys = ", ".join([*self.order_by, *self.keys])
        return facts.sparkSession.sql(
            f"{self.query('{staged}')} ORDER BY {sort_keys}", staged=staged
        )

    def publish(self, warehouse: Warehouse, staged: str) -> str:
        """Publish the mart as a view, left unordered to avoid a sort on every read."""
        return warehouse.publish_view(
            self.name, self.query(staged), [*self.keys, *self.measures]
        )

    def published(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.spark.table(warehouse.qualified(self.name))


def _build_aggregation_sql(
    source: str, key_exprs: Mapping[str, str], aggregates: Mapping[str, str]
) -> str:
    columns = ", ".join(
        f"{expression} AS {name}"
        for name, expression in {**key_exprs, **aggregates}.items()
    )
    return f"SELECT {columns} FROM {source} GROUP BY {', '.join(key_exprs.values())}"
