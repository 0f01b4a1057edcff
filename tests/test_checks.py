from promolake.quality.checks import (
    accepted_values,
    not_null,
    relationships,
    run_checks,
    unique,
)
from promolake.session import create_local_dataframe
from tests.helpers import assert_same_rows


def test_each_check_type_reports_failure_count_and_status(spark):
    orders = [
        (1, 1, "a"),
        (1, 9, "A"),
        (1, 9, "A"),
        (None, None, None),
        (None, None, "b"),
        (2, 2, ""),
    ]
    models = {
        "orders": create_local_dataframe(
            spark, orders, "id int, shop int, kind string"
        ),
        "shops": create_local_dataframe(spark, [(1,), (2,), (3,)], "shop int"),
    }
    checks = [
        not_null("orders", "id"),
        not_null("shops", "shop"),
        unique("orders", "id"),
        unique("orders", "id", "shop"),
        unique("shops", "shop"),
        accepted_values("orders", "kind", ["a", "b"]),
        relationships("orders", "shop", "shops", "shop"),
        relationships("orders", "id", "shops", "shop"),
    ]
    assert_same_rows(
        run_checks(models, checks),
        [
            ("orders", "id", "not_null", 2, False),
            ("shops", "shop", "not_null", 0, True),
            ("orders", "id", "unique", 1, False),
            ("orders", "id,shop", "unique", 2, False),
            ("shops", "shop", "unique", 0, True),
            ("orders", "kind", "accepted_values", 2, False),
            ("orders", "shop", "relationships", 2, False),
            ("orders", "id", "relationships", 0, True),
        ],
    )


def test_checks_support_string_keys(spark):
    models = {
        "visits": create_local_dataframe(
            spark,
            [("a",), ("a",), ("A",), ("",), ("",), (None,), (None,)],
            "page string",
        ),
        "pages": create_local_dataframe(spark, [("a",), (None,)], "page string"),
    }
    results = run_checks(
        models,
        [unique("visits", "page"), relationships("visits", "page", "pages", "page")],
    )
    assert_same_rows(
        results.select("test_name", "failures"), [("unique", 2), ("relationships", 3)]
    )
