import pyarrow.parquet as pq
from pyspark.sql import functions as F

from promolake.llm import quality, queries
from promolake.session import create_local_dataframe
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm import plain

PROSE = (
    "The ferry left the harbour at dawn, and most passengers went below to sleep.\n"
    "By noon the wind had turned, so the captain chose a longer route around the islands.\n"
    "Nobody minded the delay, because the kitchen served soup and fresh bread until evening came at last "
    "and the lights of the town appeared."
)


def keeps(policy: quality.QualityPolicy, failed_rules: set[str]) -> bool:
    return (
        not failed_rules & set(policy.fatal)
        and len(failed_rules & set(policy.minor)) <= policy.tolerated
    )


def test_sample_documents_match_reference_without_python_udfs_or_shuffle(
    spark, medium_dir, sample_texts
):
    result = queries.quality_ledger(spark, medium_dir)
    rows = {row.doc_id: row for row in result.collect()}
    for doc_id, text in sample_texts.items():
        row, expected = rows[doc_id], plain.compute_base_metrics(text)
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)

    labels = [row for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()]
    matches = [
        rows[row["doc_id"]].kept == row["quality"]
        for row in labels
        if not rows[row["doc_id"]].base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)
    plan = get_executed_plan(result.filter("kept"))
    assert (
        "Python" not in plan and "Exchange" not in plan and plan.count("Generate") == 1
    )


def test_handles_edge_case_rows_and_column_name_collisions(documents, draw, new_words):
    texts = [
        "".join(
            draw.choices(["a ", "b ", "a\n", "#\r\n", " \n"], k=draw.randint(1, 60))
        )
        for _ in range(200)
    ]
    rows = [
        *enumerate([*plain.EDGE_CASE_TEXTS, *texts]),
        (None, "x " * 5),
        (None, "x " * 6),
        (3, "one"),
    ]
    rows.append((-1, " ".join(new_words(40_000) * 2 + new_words(10))))
    metrics = quality.with_quality_metrics(
        documents(rows).withColumns(
            {"n_words": F.lit("old"), "failure_bits": F.lit("old")}
        )
    )
    expected = [
        (doc_id, *plain.compute_base_metrics(text).values()) for doc_id, text in rows
    ]
    assert_same_rows(
        metrics.select("doc_id", *plain.compute_base_metrics("")), expected
    )
    assert quality.compute_ablations(
        quality.with_quality_metrics(documents([]))
    ).isEmpty()


def test_each_rule_rejects_a_violating_text(documents):
    # Synthetic low-quality texts, keyed by the rule they violate.
    failing_texts = {
        "few_words": "Only five words are here.",
        "repeated_phrases": f"{PROSE} {PROSE}",
        "many_symbols": PROSE.replace(",", " ###"),
        "repeated_line_text": PROSE
        + "\nSubscribe-to-our-wonderful-weekly-newsletter." * 4,
        "odd_word_length": PROSE.replace(" ", "", 50),
        "mostly_capitals": PROSE.upper(),
        "few_letters": " ".join(f"{number}.25" for number in range(100)),
        "stuttering": " ".join(f"{word} {word}" for word in PROSE.split()),
        "repeated_lines": PROSE + "\nYes." * 3,
        "short_text": PROSE.partition("\n")[0],
        "unfinished_lines": PROSE.replace(".", ""),
    }
    result = quality.with_verdict(
        quality.with_quality_metrics(documents([PROSE, *failing_texts.values()])),
        quality.STRICT,
    )
    valid_row, *invalid_rows = sorted(result.collect())
    assert (
        valid_row.kept
        and valid_row.failure_bits == 0
        and list(failing_texts) == list(quality.RULE_BITS)
    )
    assert [
        name
        for name, row in zip(failing_texts, invalid_rows)
        if row.kept or name not in row.failed_rules
    ] == []


def test_drop_low_quality_leaves_retained_rows_unchanged(documents):
    docs = documents([PROSE, None, PROSE.upper(), (0, PROSE)]).withColumns(
        {"kept": F.lit(0), "row": F.lit(1)}
    )
    assert_same_rows(quality.drop_low_quality(docs), [(0, PROSE, 0, 1)] * 2)


def test_ablations_match_reevaluation_without_each_rule(spark, draw):
    failures = [
        {name for name in quality.RULE_BITS if draw.random() < 0.2} for _ in range(400)
    ]
    failures = [
        failed | {"short_text"} if "few_words" in failed else failed
        for failed in failures
    ]
    expected = []
    for policy in quality.POLICIES:
        for rule in quality.RULE_BITS:
            rule_failures = [failed for failed in failures if rule in failed]
            n_retained = sum(keeps(policy, failed) for failed in rule_failures)
            n_recovered = (
                sum(keeps(policy, failed - {rule}) for failed in rule_failures)
                - n_retained
            )
            implied_rules = ",".join(set.intersection(*rule_failures) - {rule})
            expected.append(
                (
                    policy.version,
                    rule,
                    len(rule_failures),
                    n_recovered,
                    3 * n_recovered,
                    n_retained,
                    implied_rules,
                )
            )
    rows = [(sum(quality.RULE_BITS[name] for name in failed), 3) for failed in failures]
    assert_same_rows(
        quality.compute_ablations(
            create_local_dataframe(spark, rows, "failure_bits bigint, n_words bigint")
        ),
        expected,
    )
