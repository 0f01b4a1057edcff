"""Tests for spelling suggestions against a brute-force comparison of all values and dimension members."""

from collections import Counter

import pytest

from promolake.dimensions import DIMENSIONS
from promolake.quality.failures import unmapped_category_suggestions
from promolake.sources import inputs
from tests.helpers import assert_same_rows, read_input_rows


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[i] + (source_char != target_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def normalise_name(name: str | None) -> str:
    return (name or "").lower().strip(" ")


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_suggests_closest_member_for_each_unmapped_value(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = read_input_rows(inputs.RAW_CAMPAIGNS, data_dir)
    members = read_input_rows(inputs.MEMBERS, data_dir)
    expected = []
    for dimension in DIMENSIONS:
        candidates = [
            (row["member_id"], row["member_name"])
            for row in members
            if row["dimension"] == dimension.name
        ]
        for value, n_records in Counter(
            normalise_name(record[dimension.record_column]) for record in records
        ).items():
            matches = [
                (edit_distance(value, normalise_name(name)), member_id, name)
                for member_id, name in candidates
            ]
            distance, member_id, name = min(
                (match for match in matches if match[0] <= 2),
                default=(None, None, None),
            )
            if value and distance != 0:
                expected.append(
                    (dimension.name, value, n_records, member_id, name, distance)
                )
    assert {row[-1] for row in expected} == {None, 1, 2}
    assert_same_rows(unmapped_category_suggestions(spark, data_dir), expected)
