"""Tests for deduplication: record equality and shuffle size."""

import pytest

from promolake.dimensions import DIMENSIONS
from promolake.plans import cleaning
from promolake.schema import MEASURES, RECORD_SCHEMA
from promolake.session import create_local_dataframe
from promolake.sources import inputs
from tests.helpers import assert_same_rows, get_executed_plan, get_shuffle_bytes

# Synthetic test record.
DEFAULT_RECORD = (
    dict.fromkeys(RECORD_SCHEMA)
    | dict.fromkeys(MEASURES, 1)
    | {dim.record_column: dim.listed[0] for dim in DIMENSIONS}
)


def landed(spark, records: list[dict]):
    return create_local_dataframe(
        spark, [tuple(record.values()) for record in records], inputs.RAW_CAMPAIGNS.ddl
    )


def test_dedup_does_not_shuffle_known_member_names_as_strings(spark, small_dir):
    cleaned_df = cleaning.clean_without_dedup(
        inputs.RAW_CAMPAIGNS.read(spark, small_dir)
    )
    assert get_shuffle_bytes(
        cleaning.deduplicate_records(cleaned_df)
    ) < 0.9 * get_shuffle_bytes(cleaned_df.distinct())


def test_dedup_plan_has_no_case_when_branches(spark, small_dir):
    assert "CASE WHEN" not in get_executed_plan(
        cleaning.deduplicate_records(inputs.RAW_CAMPAIGNS.read(spark, small_dir))
    )


def test_duplicates_are_combined_before_shuffle(spark):
    baseline_bytes, duplicated_bytes = (
        get_shuffle_bytes(
            cleaning.clean(landed(spark, [DEFAULT_RECORD] * n).coalesce(2))
        )
        for n in (2, 1000)
    )
    assert duplicated_bytes == baseline_bytes > 0


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_dedup_distinguishes_known_unknown_empty_and_null_names(spark, dimension):
    column = dimension.record_column
    unknown_names = [None, "", "1", "null", "fax"]
    raw_names = [
        *dimension.listed,
        *[f" {name.upper()} " for name in dimension.listed],
        *unknown_names,
        *unknown_names,
    ]
    cleaned_df = cleaning.clean(
        landed(spark, [DEFAULT_RECORD | {column: raw_name} for raw_name in raw_names])
    )
    assert_same_rows(
        cleaned_df.select(column),
        [(name,) for name in [*map(str.lower, dimension.listed), *unknown_names]],
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_dedup_matches_distinct(spark, request, folder):
    cleaned_df = cleaning.clean_without_dedup(
        inputs.RAW_CAMPAIGNS.read(spark, request.getfixturevalue(folder))
    )
    deduplicated_df = cleaning.deduplicate_records(cleaned_df).drop(
        "gender", "age_group"
    )
    assert deduplicated_df.schema == cleaned_df.schema
    assert_same_rows(deduplicated_df, cleaned_df.distinct().toArrow())


def test_clean_supports_streaming_append_mode(spark, awkward_dir, tmp_path):
    writer = cleaning.clean(
        inputs.RAW_CAMPAIGNS.stream(spark, awkward_dir)
    ).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "rows"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    expected = cleaning.clean(inputs.RAW_CAMPAIGNS.read(spark, awkward_dir))
    assert_same_rows(spark.read.parquet(str(tmp_path / "rows")), expected.toArrow())
