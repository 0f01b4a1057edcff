"""Tests for the weekly incremental load and the warehouse data dictionary."""

import shutil

import pyarrow.parquet as pq

from promolake.operators.members import build_seed_members
from promolake.plans import cleaning, dictionary, ingest, star, weekly_load
from promolake.plans.incremental import DEDUP_ORDER_COLUMNS
from promolake.sources import inputs
from tests.helpers import assert_same_rows, get_expected_result, read_input_rows
from tests.test_expected_results import EXPECTED_COLUMNS


def test_incremental_load_keeps_latest_delivery_when_older_files_arrive_late(
    spark, medium_dir
):
    def get_latest_by_campaign(rows) -> dict:
        order_columns = ("delivered_on", *DEDUP_ORDER_COLUMNS)
        sorted_rows = sorted(
            rows,
            key=lambda row: [
                (row[name] is not None, row[name]) for name in order_columns
            ],
        )
        return {
            row.campaign_id: row[:-1]
            for row in sorted_rows
            if row.campaign_id is not None
        }

    files = {
        (line["delivered_on"], line["file_name"])
        for line in read_input_rows(inputs.DELIVERY_LINES, medium_dir)
    }
    late_files = dict(sorted(files, reverse=True))
    records = cleaning.clean_without_dedup(
        ingest.parse_accepted_records(inputs.DELIVERY_LINES.read(spark, medium_dir))
    )
    facts = star.fact_rows(records, "delivered_on", "file_name").collect()
    initial_load = get_latest_by_campaign(
        row
        for row in facts
        if row.delivered_on != max(late_files)
        and row.file_name != late_files[row.delivered_on]
    )
    expected = [
        (
            *row,
            (
                "inserted"
                if campaign_id not in initial_load
                else "kept" if initial_load[campaign_id] == row else "updated"
            ),
        )
        for campaign_id, row in get_latest_by_campaign(facts).items()
    ]
    assert len({row[-1] for row in expected}) == 3
    assert_same_rows(weekly_load.weekly_incremental_load(spark, medium_dir), expected)


def test_data_dictionary_has_descriptions_and_row_counts_for_all_models(
    spark, small_dir, tmp_path
):
    # The marts read the star schema built from the raw records, not the stored facts.
    shutil.copy(inputs.RAW_CAMPAIGNS.path(small_dir), tmp_path)
    pq.write_table(
        get_expected_result("fact_marketing", small_dir),
        inputs.FACTS.path(str(tmp_path)),
    )
    pq.write_table(
        build_seed_members(spark).toArrow(), inputs.MEMBERS.path(str(tmp_path))
    )
    rows = sorted(
        dictionary.warehouse_data_dictionary(spark, small_dir).collect(),
        key=lambda row: row.column_no,
    )
    assert len({row.model_description for row in rows} - {None}) == 18 and all(
        row.column_description for row in rows
    )
    for model in dictionary.MODELS:
        model_rows = [row for row in rows if row.model == model.name]
        assert (
            ", ".join(f"{row.column_name} {row.data_type}" for row in model_rows)
            == EXPECTED_COLUMNS[model.name]
        )
        assert {row.n_rows for row in model_rows} == {
            get_expected_result(model.name, str(tmp_path)).num_rows
        }
