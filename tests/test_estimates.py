"""Check that approximate aggregates and samples stay within their error bounds of the exact results."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from promolake.analytics import dashboard, locations
from promolake.quality import profile
from promolake.schema import MEASURES, RECORD_SCHEMA
from promolake.sources import inputs
from tests.helpers import assert_same_rows, query_duckdb, read_input_rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_campaign_counts_are_within_tolerance(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT location, period, count(*) AS n_rows, count(DISTINCT campaign_id) AS n_campaigns
           FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM campaign_facts)
           WHERE campaign_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL""",
    ).to_pylist()
    estimates = {
        (row.location, row.period): row
        for row in locations.approx_campaign_counts(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["location"], row["period"]]
        assert estimate.n_rows == row["n_rows"]
        assert estimate.approx_campaigns == pytest.approx(
            row["n_campaigns"], rel=0.05, abs=2
        )


def test_approx_quantiles_are_monotonic_and_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for record in read_input_rows(inputs.RAW_CAMPAIGNS, data_dir):
        channel = record["channel_used"] and record["channel_used"].lower().strip(" ")
        for measure in MEASURES:
            if record[measure] is not None and math.isfinite(record[measure]):
                values[channel, measure].append(record[measure])

    estimates = defaultdict(dict)
    for channel, measure, pct, n_values, estimate in profile.approx_measure_quantiles(
        spark, data_dir
    ).collect():
        group = values[channel, measure]
        assert n_values == len(group) and estimate in group
        assert 100 * sum(value < estimate for value in group) <= (pct + 1) * len(group)
        assert 100 * sum(value <= estimate for value in group) >= (pct - 1) * len(group)
        estimates[channel, measure][pct] = estimate
    for group in values:
        quantiles = [estimates[group][pct] for pct in (5, 25, 50, 75, 95, 99)]
        assert quantiles == sorted(quantiles)


def test_approx_column_profile_is_within_tolerance(spark, data_dir):
    profiles = sorted(
        profile.approx_column_profile(spark, data_dir).collect(),
        key=lambda row: row.column_no,
    )
    assert [(row.column_name, row.data_type) for row in profiles] == list(
        RECORD_SCHEMA.items()
    )
    for row in profiles:
        name = row.column_name
        exact = query_duckdb(
            data_dir,
            f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}) FROM campaigns_raw",
        )
        n_rows, n_nulls, n_distinct = exact.to_pylist()[0].values()
        assert (row.n_rows, row.n_nulls) == (n_rows, n_nulls)
        assert row.approx_distinct == pytest.approx(n_distinct, rel=0.05, abs=2)


def test_dashboard_extract_is_a_weighted_stratified_sample(spark, data_dir):
    rows = [
        (
            row["date"] and row["date"].replace(day=1),
            row["channel_id"],
            row["campaign_id"],
            row["engagement_score"],
        )
        for row in read_input_rows(inputs.FACTS, data_dir)
    ]
    sample = dashboard.dashboard_extract_sample(spark, data_dir).collect()
    stratum_sizes = Counter(row[:2] for row in rows)
    assert Counter(row[:2] for row in sample) == {
        stratum: min(size, 100) for stratum, size in stratum_sizes.items()
    }
    assert Counter(row[:4] for row in sample) <= Counter(rows)
    assert sum(row.weight for row in sample) == pytest.approx(len(rows))

    scores = [row[3] for row in rows if row[3] is not None]
    scored_rows = [row for row in sample if row.engagement_score is not None]
    weighted_mean = statistics.fmean(
        [row.engagement_score for row in scored_rows],
        [row.weight for row in scored_rows],
    )
    assert weighted_mean == pytest.approx(
        statistics.fmean(scores), abs=statistics.pstdev(scores) / 10
    )


def test_sample_is_independent_of_row_order(spark, awkward_dir):
    facts = inputs.FACTS.read(spark, awkward_dir)
    assert_same_rows(
        dashboard.build_extract(facts.repartition(7), 3),
        dashboard.build_extract(facts, 3).toArrow(),
    )


def test_duplicate_rows_are_sampled_uniformly_and_independently(spark):
    """Check that the duplicate count per stratum has the hypergeometric mean and variance.

    Each of the 400 strata has 90 rows, 30 of them identical, from which 9 are sampled.
    """
    value = F.greatest(F.floor(F.col("id") / 400), F.lit(29))
    df = spark.range(400 * 90).select(
        (F.col("id") % 400).alias("stratum"), value.alias("value")
    )
    counts_df = (
        dashboard.stratified_sample(df, ["stratum"], 9)
        .groupBy("stratum")
        .agg(F.count_if(F.col("value") == 29))
    )
    duplicate_counts = [row[1] for row in counts_df.collect()]
    assert statistics.fmean(duplicate_counts) == pytest.approx(3, abs=0.25)
    assert statistics.variance(duplicate_counts) == pytest.approx(
        9 * (1 / 3) * (2 / 3) * 81 / 89, rel=0.25
    )
