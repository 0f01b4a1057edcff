"""Test the models against NumPy reference implementations and on held-out data."""

import datetime
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from promolake.analytics.call_effort import aggregate_by_attempt
from promolake.dimensions import CHANNEL, CUSTOMER_SEGMENT
from promolake.models import (
    additive,
    campaign_return,
    clusters,
    deposit_features,
    deposit_propensity,
    deposit_rules,
    evaluation,
    forecast,
)
from promolake.models.deposit_features import CLIENT_FEATURES
from promolake.session import create_local_dataframe
from promolake.sources import inputs
from promolake.streaming import scoring
from promolake.streaming.sinks import run_streams
from tests.helpers import (
    ONE_FILE_PER_BATCH,
    assert_same_rows,
    read_input_rows,
    delete_last_commits,
    reopen_warehouse,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_calls_and_features(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the calls indexed by call_id and their one-hot encoded features, with columns named 'feature=value'."""
    rows = read_input_rows(inputs.DEPOSIT_CALLS, data_dir)
    for row in rows:
        row["age"] = None if row["age"] is None else str(row["age"] // 10 * 10)
        row["label"] = {"yes": 1, "no": 0}.get((row["y"] or "").lower().strip(" "))
        row |= {
            name: "unknown" if row[name] is None else row[name].lower().strip(" ")
            for name in CLIENT_FEATURES
        }
    calls = pd.DataFrame(rows).set_index("call_id")
    return calls, pd.get_dummies(
        calls[list(CLIENT_FEATURES)].assign(intercept=""), prefix_sep="=", dtype=float
    )


def fit_newton(features: pd.DataFrame, labels: pd.Series) -> pd.Series:
    design = features.loc[labels.index].to_numpy()
    penalty = np.diag(0.001 * (features.columns != "intercept="))
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (probs - labels.to_numpy()) / len(design) + penalty @ weights
        )
        weights -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design / len(design) + penalty, gradient
        )
    return pd.Series(weights, features.columns)


def roc_auc(scores, labels) -> float:
    ranks = pd.Series(list(scores)).rank().to_numpy()
    is_positive = np.array(list(labels)) == 1
    n_positive = is_positive.sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )


def test_odds_ratios_match_reference_fit(spark, data_dir):
    calls, features = load_calls_and_features(data_dir)
    labels = calls.label.dropna()
    counts = features.loc[labels.index].sum()
    fitted = deposit_features.deposit_driver_odds(spark, data_dir).toPandas()
    fitted.index = fitted.feature + "=" + fitted.feature_value
    assert fitted.n_calls.to_dict() == counts[counts > 0].to_dict()
    expected = np.exp(fit_newton(features, labels))[fitted.index]
    assert fitted.odds_ratio.to_dict() == pytest.approx(expected.to_dict(), rel=0.005)


def loss_gradient(weights, examples: pd.DataFrame, features: list[str]) -> list[float]:
    """Return the gradient of the L2-regularised logistic loss, which is zero at the minimum."""
    coefs = {(row.feature, row.feature_value): row.weight for row in weights.collect()}
    logits = coefs["intercept", ""] + sum(
        np.array([coefs[name, value] for value in examples[name]]) for name in features
    )
    errors = (
        (1 / (1 + np.exp(-logits)) - examples.label)
        * examples.votes
        / examples.votes.sum()
    )
    sums = {name: errors.groupby(examples[name]).sum() for name in features}
    return [
        errors.sum(),
        *[
            sums[name][value] + 0.001 * coefs[name, value]
            for name, value in coefs
            if name in sums
        ],
    ]


def test_logistic_fit_converges_with_high_cardinality_features(spark):
    shop, kind = F.col("id") % 3001, F.col("id") % 7
    label = (F.pmod(F.hash("id"), F.lit(12)) < kind + shop % 3).cast("int")
    examples = spark.range(30_000).select(
        shop.cast("string"), kind.cast("string"), label, F.lit(1.0)
    )
    examples = examples.toDF("shop", "kind", "label", "votes")
    gradient = loss_gradient(
        additive.fit_logistic(examples, ["shop", "kind"]),
        examples.toPandas(),
        ["shop", "kind"],
    )
    assert gradient == pytest.approx([0] * 3009, abs=1e-6)


def test_linear_fit_converges_with_high_cardinality_features(spark):
    shop, kind = F.col("id") % 2000, F.col("id") % 7
    examples = spark.range(20_000).select(
        shop.cast("string").alias("shop"),
        kind.cast("string").alias("kind"),
        (5 + F.sin(shop) + kind).alias("label"),
    )
    weights = additive.fit_linear(examples, ["shop", "kind"])
    predictions = additive.with_prediction(
        examples, weights, ["shop", "kind"], "predicted"
    )
    assert (
        predictions.agg(F.max(F.abs(F.col("predicted") - F.col("label")))).first()[0]
        < 0.2
    )


def test_logistic_fit_converges_with_extremely_rare_category(spark, monkeypatch):
    monkeypatch.setitem(additive.SOLVER_SETTINGS, "maxIter", 100)
    rows = [
        ("a", 1, 0.07),
        ("a", 0, 0.63),
        ("b", 1, 0.27),
        ("b", 0, 0.03),
        ("c", 1, 1e-12),
    ]
    examples = create_local_dataframe(
        spark, rows, "kind string, label int, votes double"
    )
    weights = additive.fit_logistic(examples, ["kind"], F.col("votes"))
    assert loss_gradient(weights, examples.toPandas(), ["kind"]) == pytest.approx(
        [0] * 4, abs=1e-9
    )


def test_unconverged_model_is_not_saved(spark, warehouse, small_dir, monkeypatch):
    monkeypatch.setitem(additive.SOLVER_SETTINGS, "maxIter", 3)
    with pytest.raises(additive.ConvergenceError):
        deposit_propensity.train_propensity(
            warehouse, inputs.DEPOSIT_CALLS.read(spark, small_dir)
        )
    assert not warehouse.exists(deposit_propensity.PROPENSITY_MODEL)


def test_single_class_labels_yield_scores_but_no_odds_ratios(
    spark, warehouse, small_dir
):
    calls = inputs.DEPOSIT_CALLS.read(spark, small_dir).withColumn("y", F.lit("no"))
    assert deposit_features.compute_odds_ratios(calls).isEmpty()
    assert deposit_propensity.train_propensity(warehouse, calls)["roc_auc"] is None
    assert all(
        0 < row.score < 0.01
        for row in deposit_propensity.score_calls(warehouse, calls).collect()
    )


def test_auc_distinguishes_near_zero_scores(spark, as_on_a_cluster):
    rows = [(int(i % 9 > 5 or i % 13 == 0), i % 9 * 1e-12) for i in range(200)]
    metrics = evaluation.evaluate_classifier(
        create_local_dataframe(spark, rows, "label int, score double")
    )
    labels, scores = zip(*rows)
    assert metrics["n_rows"] == 200 and metrics["roc_auc"] == pytest.approx(
        roc_auc(scores, labels), abs=1e-12
    )


def test_aggregates_to_one_row_per_attempt(spark, small_dir):
    calls = inputs.DEPOSIT_CALLS.read(spark, small_dir).withColumn(
        "campaign", (F.col("call_id") % 25 + 1).cast("int")
    )
    assert sorted(
        row.attempt_no for row in aggregate_by_attempt(calls).collect()
    ) == list(range(1, 26))


def test_propensity_on_held_out_calls(spark, warehouse, large_dir):
    calls, features = load_calls_and_features(large_dir)
    labels = calls.label.dropna()
    train = labels[labels.index % 5 != 0]
    test = labels[labels.index % 5 == 0]
    calls_df = inputs.DEPOSIT_CALLS.read(spark, large_dir)
    metrics = deposit_propensity.train_propensity(
        warehouse, calls_df.drop("duration", "client_id")
    )

    scored = (
        deposit_propensity.score_calls(reopen_warehouse(warehouse), calls_df)
        .toPandas()
        .set_index("call_id")
    )
    split_sizes = {
        "train": len(train),
        "test": len(test),
        "unlabelled": len(calls) - len(labels),
    }
    assert Counter(scored.data_split) == split_sizes
    assert scored.score.between(0, 1).all()
    actual_auc = roc_auc(scored.score[test.index], test)
    assert (
        actual_auc
        >= roc_auc(features.loc[test.index] @ fit_newton(features, train), test) - 0.005
    )
    assert metrics["roc_auc"] == pytest.approx(actual_auc, abs=0.001)
    assert scored.score[test.index].mean() == pytest.approx(test.mean(), abs=0.01)


def test_held_out_labels_do_not_leak_and_unseen_categories_are_scored(
    spark, warehouse, awkward_dir, small_dir
):
    scored = deposit_propensity.deposit_propensity_scores(spark, awkward_dir).select(
        "call_id", F.round("score", 3)
    )
    calls = inputs.DEPOSIT_CALLS.read(spark, awkward_dir)
    relabelled = calls.withColumn(
        "y", F.when(F.col("call_id") % 5 == 0, "yes").otherwise(F.col("y"))
    )
    deposit_propensity.train_propensity(warehouse, relabelled)
    rescored = deposit_propensity.score_calls(warehouse, calls).select(
        "call_id", F.round("score", 3)
    )
    assert_same_rows(rescored, scored.toArrow())
    unseen_scores = deposit_propensity.score_calls(
        warehouse, inputs.DEPOSIT_CALLS.read(spark, small_dir)
    )
    assert all(0 < row.score < 1 for row in unseen_scores.collect())


def test_call_list_is_top_decile(spark, as_on_a_cluster, data_dir):
    calls, features = load_calls_and_features(data_dir)
    probs = 1 / (1 + np.exp(-features @ fit_newton(features, calls.label.dropna())))
    candidates = calls[calls.y.isna()].reset_index().groupby("client_id").call_id.max()
    call_list = sorted(deposit_propensity.deposit_call_list(spark, data_dir).collect())
    assert [row.rank_no for row in call_list] == list(
        range(1, math.ceil(len(candidates) / 10) + 1)
    )
    assert call_list == sorted(call_list, key=lambda row: (-row.score, row.client_id))
    assert all(candidates[row.client_id] == row.call_id for row in call_list)
    top_decile_mean = probs[candidates].nlargest(len(call_list)).mean()
    assert probs[[row.call_id for row in call_list]].mean() >= 0.99 * top_decile_mean


def test_cumulative_gains_match_reference(spark, as_on_a_cluster):
    calls = [
        (call_id, int(call_id % 7 > 4 or call_id % 11 == 0), call_id % 7 / 10)
        for call_id in range(-3, 100)
    ]
    deciles = defaultdict(list)
    for rank, call in enumerate(sorted(calls, key=lambda call: (-call[2], call[0]))):
        deciles[rank * 10 // len(calls) + 1].append(call)
    expected, cumulative_labels = [], []
    for decile_no, decile in deciles.items():
        _, labels, scores = zip(*decile)
        cumulative_labels += labels
        shares = len(cumulative_labels) / len(calls), sum(cumulative_labels) / sum(
            call[1] for call in calls
        )
        expected.append(
            (
                decile_no,
                len(decile),
                sum(labels),
                np.mean(scores),
                np.mean(labels),
                *shares,
            )
        )
    scored = create_local_dataframe(
        spark, calls, "call_id bigint, label int, score double"
    )
    assert_same_rows(deposit_propensity.compute_cumulative_gains(scored), expected)


def test_top_decile_lift_exceeds_two_on_held_out_calls(spark, medium_dir):
    deciles = sorted(
        deposit_propensity.deposit_gains_by_decile(spark, medium_dir).collect()
    )
    assert (
        len(deciles) == 10
        and deciles[0].share_of_deposits > 0.2
        and deciles[-1].share_of_deposits == 1
    )


def test_targeting_rules_cover_each_call_once_and_generalise_to_test_set(
    spark, large_dir
):
    calls, _ = load_calls_and_features(large_dir)
    train = calls[calls.label.notna() & (calls.index % 5 != 0)]
    rules = sorted(deposit_rules.deposit_targeting_rules(spark, large_dir).collect())
    assert 3 <= len(rules) <= 8 and sum(rule.n_calls for rule in rules) == len(train)
    for rule in rules:
        matched = train.query(
            rule.rule.replace(" is not ", " != ").replace(" is ", " == ")
        )
        assert (len(matched), matched.label.sum()) == (rule.n_calls, rule.n_deposits)
        std_error = math.sqrt(
            rule.deposit_rate * (1 - rule.deposit_rate) / rule.test_calls
        )
        assert rule.test_deposit_rate == pytest.approx(
            rule.deposit_rate, abs=4 * std_error
        )
    assert rules == sorted(rules, key=lambda rule: -rule.deposit_rate)
    assert rules[0].test_deposit_rate > 2 * train.label.mean()
    assert rules[-1].share_of_calls == rules[-1].share_of_deposits == 1


def test_predicted_roi_matches_least_squares(spark, large_dir):
    facts = pd.DataFrame(read_input_rows(inputs.FACTS, large_dir)).dropna(
        subset=["campaign_id", "roi"]
    )
    design = pd.get_dummies(
        facts[list(additive.CATEGORY_FEATURES)].astype(str), dtype=float
    ).to_numpy()
    is_test = (facts.campaign_id % 5 == 0).to_numpy()
    coefs = np.linalg.lstsq(design[~is_test], facts.roi[~is_test])[0]
    reference_rmse = np.sqrt(
        np.mean((design[is_test] @ coefs - facts.roi[is_test]) ** 2)
    )

    predictions = campaign_return.campaign_roi_prediction(spark, large_dir).toPandas()
    held_out = predictions[predictions.data_split == "test"]
    assert len(held_out) == is_test.sum()
    assert (
        np.sqrt(np.mean((held_out.predicted_roi - held_out.roi) ** 2))
        <= 1.001 * reference_rmse
        < held_out.roi.std()
    )


@pytest.mark.parametrize("roi", ["roi", "double(2)"])
def test_predicted_roi_is_finite_for_every_row(spark, warehouse, awkward_dir, roi):
    facts = inputs.FACTS.read(spark, awkward_dir).withColumn("roi", F.expr(roi))
    campaign_return.train_return_model(warehouse, facts)
    predictions = campaign_return.predict_returns(
        reopen_warehouse(warehouse), facts
    ).collect()
    assert len(predictions) == facts.count() and all(
        math.isfinite(row.predicted_roi) for row in predictions
    )
    for row in predictions:
        is_labelled = (
            row.campaign_id is not None
            and row.roi is not None
            and math.isfinite(row.roi)
        )
        assert (row.data_split != "unlabelled") == is_labelled


def squared_distances(points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [
            points[assignments == cluster].mean(axis=0)
            for cluster in np.unique(assignments)
        ]
    )
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def reference_k_means_cost(points: np.ndarray, seed: int) -> float:
    initial_centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    assignments = (
        ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    while True:
        distances = squared_distances(points, assignments)
        if (distances.argmin(axis=1) == assignments).all():
            return distances.min(axis=1).sum()
        assignments = distances.argmin(axis=1)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_clustering_cost_is_close_to_best_of_ten_reference_runs(spark, request, folder):
    clustered = clusters.campaign_clusters(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    values = clustered[list(clusters.PROFILE_MEASURES)].to_numpy(float)
    points = (values - values.mean(axis=0)) / values.std(axis=0)
    assignments = clustered.cluster_no.to_numpy() - 1
    sizes = np.bincount(assignments).tolist()
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)
    distances = squared_distances(points, assignments)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.97
    cost = distances[np.arange(len(points)), assignments].sum()
    assert cost <= 1.05 * min(
        reference_k_means_cost(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize(
    "returns",
    [
        [1.0],
        [1.0, 2.0, 3.0],
        [0.0, 1e-3, 2e-3, 3e-3, 1e3],
        [0.0, 1.0, 2.0, 3.0, 4.0, 1e6],
    ],
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, returns):
    rows = [(1, 0.5, roi, 7) for roi in [*returns, *returns, float("nan"), None]]
    facts = create_local_dataframe(
        spark,
        rows,
        "campaign_id bigint, conversion_rate double, roi double, engagement_score int",
    )
    assignments = {
        (row.roi, row.cluster_no)
        for row in clusters.cluster_by_performance(facts).collect()
    }
    assert len(assignments) == len(returns)
    assert {cluster_no for _, cluster_no in assignments} == set(
        range(1, min(len(returns), 5) + 1)
    )


def test_forecast_is_no_worse_than_weekday_mean_baseline(spark, large_dir):
    clicks = Counter()
    for fact in read_input_rows(inputs.FACTS, large_dir):
        if (
            None not in (fact["channel_id"], fact["date"], fact["clicks"])
            and fact["clicks"] >= 0
        ):
            clicks[fact["channel_id"], fact["date"].toordinal()] += fact["clicks"]
    test_start = max(day for _, day in clicks) - 27

    rows = forecast.channel_clicks_forecast(spark, large_dir).collect()
    assert len(rows) == 28 * len(
        {channel for channel, day in clicks if day < test_start}
    )
    forecast_error = baseline_error = 0
    for channel, date, actual, predicted in rows:
        assert actual == clicks[channel, date.toordinal()] and predicted >= 0
        weekday = test_start + (date.toordinal() - test_start) % 7
        forecast_error += abs(predicted - actual)
        baseline_error += abs(
            sum(clicks[channel, weekday - 7 * weeks] for weeks in (1, 2, 3, 4)) / 4
            - actual
        )
    assert forecast_error <= baseline_error


def test_backtest_captures_weekly_seasonality_without_leakage(spark):
    days = [
        datetime.date(2024, 1, 1) + datetime.timedelta(offset) for offset in range(84)
    ]
    rows = [
        (1, day, 10 * day.weekday() if offset < 56 else 999)
        for offset, day in enumerate(days)
    ]
    facts = create_local_dataframe(
        spark, [*rows, (2, days[-1], 5)], "channel_id bigint, date date, clicks int"
    )
    predictions = forecast.backtest(facts)
    assert_same_rows(
        predictions, [(1, day, 999, 10.0 * day.weekday()) for day in days[56:]]
    )


def test_forecast_is_robust_to_single_outlier(spark):
    days = [
        datetime.date(2024, 1, 1) + datetime.timedelta(offset) for offset in range(112)
    ]
    rows = [
        (1, day, 10**9 if offset == 20 else 10 + day.weekday())
        for offset, day in enumerate(days[:84])
    ]
    predictions = forecast.forecast_next_days(
        create_local_dataframe(spark, rows, "channel_id bigint, date date, clicks int")
    )
    assert_same_rows(predictions, [(1, day, 10.0 + day.weekday()) for day in days[84:]])


def test_duplicate_facts_do_not_bias_conversion_model(spark, warehouse, small_dir):
    def fit_weights(facts) -> dict:
        scoring.train_conversion_model(warehouse, facts)
        return {
            row[:2]: row.weight
            for row in warehouse.read(scoring.CONVERSION_MODEL).collect()
        }

    facts = inputs.FACTS.read(spark, small_dir)
    duplicates = create_local_dataframe(
        spark, [facts.where("conversion_rate > 0.05").first()] * 1000, inputs.FACTS.ddl
    )
    assert fit_weights(facts.union(duplicates)) == pytest.approx(
        fit_weights(facts), abs=0.05
    )


def test_conversion_model_counts_each_fact_with_null_campaign_id(spark, warehouse):
    facts = create_local_dataframe(
        spark, [(0.2,)] * 90 + [(0.01,)] * 10, "conversion_rate double"
    )
    scoring.train_conversion_model(
        warehouse,
        facts.unionByName(create_local_dataframe(spark, [], inputs.FACTS.ddl), True),
    )
    log_odds = sum(
        row.weight for row in warehouse.read(scoring.CONVERSION_MODEL).collect()
    )
    assert log_odds == pytest.approx(math.log(9), abs=1e-4)


def test_conversion_auc_is_no_worse_than_channel_segment_baseline(spark, large_dir):
    outcomes = defaultdict(list)
    for fact in read_input_rows(inputs.FACTS, large_dir):
        if fact["conversion_rate"] is not None and 0 <= fact["conversion_rate"] <= 1:
            for group_key in (
                (fact["channel_id"], fact["customer_segment_id"]),
                "overall",
            ):
                outcomes[group_key].append(fact["conversion_rate"] > 0.05)
    positive_rates = {
        group_key: np.mean(values) for group_key, values in outcomes.items()
    }
    members = read_input_rows(inputs.MEMBERS, large_dir)
    member_ids = {
        (member["dimension"], member["member_name"].lower()): member["member_id"]
        for member in members
    }

    def get_baseline_score(message: dict) -> float:
        lookup_keys = [
            (dim.name, message[dim.record_column].lower().strip(" "))
            for dim in (CHANNEL, CUSTOMER_SEGMENT)
        ]
        return positive_rates.get(
            tuple(map(member_ids.get, lookup_keys)), positive_rates["overall"]
        )

    messages = sorted(
        read_input_rows(inputs.MESSAGES, large_dir),
        key=lambda message: -message["message_id"],
    )
    first_messages = {
        message["campaign_id"]: message
        for message in messages
        if 0 <= message["conversion_rate"] <= 1
    }.values()
    labels = [message["conversion_rate"] > 0.05 for message in first_messages]
    scores = {
        row.message_id: row.score
        for row in scoring.stream_conversion_scoring(spark, large_dir).collect()
    }
    actual_auc = roc_auc(
        (scores[message["message_id"]] for message in first_messages), labels
    )
    assert (
        actual_auc >= roc_auc(map(get_baseline_score, first_messages), labels) - 0.005
    )


def test_messages_are_scored_exactly_once_after_replay(spark, warehouse, awkward_dir):
    scoring.train_conversion_model(warehouse, inputs.FACTS.read(spark, awkward_dir))
    messages = inputs.MESSAGES.stream(spark, awkward_dir, ONE_FILE_PER_BATCH)
    for _ in range(2):
        run_streams(
            scoring.build_scoring_job(
                reopen_warehouse(warehouse),
                messages,
                inputs.MEMBERS.read(spark, awkward_dir),
            )
        )
        delete_last_commits(warehouse)
    scored = (
        warehouse.read(scoring.CONVERSION_SCORES)
        .where(F.col("score").between(0, 1))
        .drop("score")
    )
    assert_same_rows(
        scored,
        inputs.MESSAGES.read(spark, awkward_dir).select(*scored.columns).toArrow(),
    )
