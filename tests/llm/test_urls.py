"""Tests for URL classification. All URLs defined here are synthetic."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolake.llm import queries, urls
from promolake.session import create_local_dataframe
from tests.helpers import assert_same_rows, read_input_rows


def padded(url: str) -> str:
    return "\x02" * 4 + re.sub("[0-9]", "0", url.lower()) + "\x03"


def mean_log_likelihood(training_urls: set[str], url: str) -> float:
    counts_by_context = defaultdict(Counter)
    for text in map(padded, training_urls):
        for i in range(4, len(text)):
            for length in range(5):
                counts_by_context[text[i - length : i]][text[i]] += 1
    text, log_probs = padded(url), []
    for i in range(4, len(text)):
        prob = 1 / 256
        for counts in filter(
            None, (counts_by_context[text[i - length : i]] for length in range(5))
        ):
            prob = (counts[text[i]] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(prob))
    return np.mean(log_probs)


@pytest.fixture
def labelled(draw):
    def generate_url(verdict: str) -> str:
        stems = (
            ["news", "library", "garden", "science"]
            if verdict == "allow"
            else ["casino", "pills", "bonus", "win"]
        )
        host, path = (
            "-".join(draw.choices([*stems, "shop", "online"], k=2)) for _ in range(2)
        )
        return f"https://{host}.example/{path}/{draw.randrange(10**6)}"

    return lambda count: [
        (generate_url(verdict), verdict)
        for verdict in draw.choices(["allow", "block"], [2, 1], k=count)
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://A.Example.COM/en/x?q=/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/fr/a://b.com/\n", "net", "/fr/a://b.com/\n", "net/fr/", "block"),
        ("http://example.com?x=/en/", "example.com", "", None, None),
        ("http://É.com:80/", "É.com:80", "/", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = create_local_dataframe(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(urls.with_rule_verdicts(pages, queries.CRAWL_RULES), expected)
    tied_rules = [
        urls.UrlRule("allow", "e.com", "/"),
        urls.UrlRule("block", "com", "/en"),
    ]
    assert (
        urls.with_rule_verdicts(
            create_local_dataframe(spark, [("h://e.com/en",)], "url string"), tied_rules
        ).first()[-1]
        == "block"
    )


def test_scores_match_reference_witten_bell_models(spark, as_on_a_cluster, labelled):
    training = labelled(60)
    pages = create_local_dataframe(
        spark,
        [*training, *training[:1] * 50, ("http://other/", None)],
        "url string, verdict string",
    )
    model = urls.train_url_model(pages, held_out_share=0)
    test_rows = [(url,) for url, _ in labelled(10)] + [("",), ("HTTP://ÜBER.😀/\n",)]
    allowed, blocked = (
        {url for url, verdict in training if verdict == label}
        for label in ("allow", "block")
    )
    scored = urls.with_url_scores(
        create_local_dataframe(spark, test_rows, "url string"), model
    )
    scores = dict(scored.select("url", "log_ratio").collect())
    expected = {
        url: mean_log_likelihood(blocked, url) - mean_log_likelihood(allowed, url)
        for (url,) in test_rows
    }
    assert scores == pytest.approx(expected, abs=1e-5)


def test_predictions_on_unseen_urls_are_accurate_and_calibrated(spark, labelled):
    model = urls.train_url_model(
        create_local_dataframe(spark, labelled(1500), "url string, verdict string")
    )
    scored = urls.with_url_scores(
        create_local_dataframe(spark, labelled(1000), "url string, verdict string"),
        model,
    ).toPandas()
    is_blocked = scored.verdict == "block"
    assert ((scored.block_probability > 0.5) == is_blocked).mean() > 0.97
    assert scored.block_probability.mean() == pytest.approx(is_blocked.mean(), abs=0.02)


def test_sample_pages_use_matching_rule_or_fall_back_to_model(spark, medium_dir):
    rows = queries.url_verdicts(spark, medium_dir).collect()
    assert len(rows) == len(read_input_rows(queries.PAGES, medium_dir))
    for row in rows:
        host_rules = [
            rule
            for rule in queries.CRAWL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
        ]
        best_rule = max(
            (rule for rule in host_rules if row.path.startswith(rule.path)),
            key=lambda rule: len(rule.name),
            default=None,
        )
        predicted = "block" if row.block_probability > 0.5 else "allow"
        assert (row.rule, row.verdict) == (
            (best_rule.name, best_rule.verdict) if best_rule else (None, predicted)
        )


def test_handles_edge_case_rows_and_column_name_collisions_without_training_data(spark):
    rows = [(None,), ("",), ("data:" + "é0" * 50_000,), *[("http://a.org/",)] * 3]
    extra_cols = {
        "tags": F.create_map(),
        **dict.fromkeys(["verdict", "gram", "_salt"], F.lit("old")),
    }
    pages = create_local_dataframe(spark, rows, "url string").withColumns(extra_cols)
    result = urls.classify_urls(pages, queries.CRAWL_RULES).select(
        "url", "verdict", "block_probability", "gram", "_salt"
    )
    assert_same_rows(result, [(url, "allow", 0.5, "old", "old") for (url,) in rows])
    assert urls.classify_urls(pages.limit(0), queries.CRAWL_RULES).isEmpty()


def test_model_save_load_round_trip(spark, tmp_path):
    rows = [
        (f"https://{verdict}.example/{'x' * n}", verdict)
        for verdict in ("allow", "block")
        for n in range(30)
    ]
    model = urls.train_url_model(
        create_local_dataframe(spark, rows, "url string, verdict string"), order=3
    )
    urls.save_url_model(spark, model, str(tmp_path / "model"))
    loaded_model = urls.load_url_model(spark, str(tmp_path / "model"))
    assert (loaded_model.order, loaded_model.slope, loaded_model.intercept) == (
        3,
        model.slope,
        model.intercept,
    )
    assert_same_rows(loaded_model.grams, model.grams.toArrow())
    assert_same_rows(loaded_model.contexts, model.contexts.toArrow())
