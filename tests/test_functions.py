import datetime
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from promolake.dimensions import CHANNEL
from promolake.functions import csv_line, text
from promolake.functions.measures import as_ratio
from promolake.functions.periods import utc_day, utc_hour
from promolake.schema import NUMERIC_FIELDS, RECORD_SCHEMA
from promolake.session import create_local_dataframe
from promolake.sources.buckets import campaign_bucket
from tests.helpers import settings


def apply_to_values(spark, function, values, data_type="string") -> dict:
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    ).repartition(2)
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.parse_cost,
            {
                "$16,174.10": Decimal("16174.10"),
                " -$0.005 ": Decimal("-0.01"),
                "0." + "4" * 60: Decimal("0.44"),
                **dict.fromkeys(
                    [
                        "n/a",
                        "",
                        "($90.00)",
                        "€90.00",
                        "1e3",
                        "5\n",
                        "1" + "0" * 16,
                        None,
                    ]
                ),
            },
        ),
        (
            text.parse_duration,
            {
                "30 days": 30,
                " -15 days ": -15,
                "30": 30,
                **dict.fromkeys(["30 Days", "1 day", "3.0", "9" * 10, None]),
            },
        ),
        (
            text.parse_date,
            {
                "2024-02-29": datetime.date(2024, 2, 29),
                **dict.fromkeys(
                    [
                        "2023-02-29",
                        "2024-2-9",
                        "2024",
                        "2024-02-29\n",
                        "03/14/2024",
                        "0000-01-01",
                        None,
                    ]
                ),
            },
        ),
        (text.normalise, {"  ÅRE ": "åre", "\tA\xa0": "\ta\xa0", "": "", None: None}),
        (text.strip_currency, {"$1,234.50": "1234.50", "€9": "€9", None: None}),
        (
            text.gender,
            {
                "women 35-44": "women",
                "men 18-24": "men",
                "small": "all",
                "x": "",
                None: None,
            },
        ),
        (
            text.age_group,
            {"women 35-44": "35-44", "7 1-2-3": "1-2", "all ages": "", None: None},
        ),
        (
            CHANNEL.listed_id,
            {"google ads": 1, "website": 6, "fax": None, "": None, None: None},
        ),
        (CHANNEL.listed_name, {"youtube": "YouTube", "fax": None, None: None}),
    ],
)
def test_text_functions_return_expected_values(spark, function, cases):
    assert apply_to_values(spark, function, cases) == cases


def test_parse_date_preserves_date_typed_input(spark):
    day = datetime.date(2024, 5, 6)
    assert apply_to_values(spark, text.parse_date, [day], "date") == {day: day}


def test_as_ratio_scales_percentages_only_once(spark):
    cases = {0.04: 0.04, 1.0: 1.0, 12.0: 0.12, 250.0: 2.5, None: None}
    assert apply_to_values(spark, as_ratio, cases, "double") == cases


def test_utc_periods_ignore_session_time_zone(spark):
    just_before_epoch = F.timestamp_micros(F.lit(-1))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        day, hour = (
            spark.range(1)
            .select(
                utc_day(just_before_epoch), F.unix_seconds(utc_hour(just_before_epoch))
            )
            .first()
        )
    assert (day, hour) == (datetime.date(1969, 12, 31), -3600)


def test_campaign_bucket_groups_adjacent_ids_and_covers_bigint_range(spark):
    expected = {
        0: 0,
        1: 0,
        2: 0,
        -300_000: -(2**19),
        -(2**63): -(2**63),
        2**63 - 1: 2**63 - 2**56,
        None: None,
    }
    ids = create_local_dataframe(
        spark, [(campaign_id,) for campaign_id in expected], "campaign_id bigint"
    )
    assert dict(ids.select("campaign_id", campaign_bucket()).collect()) == expected


@pytest.mark.parametrize("n_campaigns", [10**8, 10**13])
def test_latest_campaign_buckets_cover_small_fraction_of_table_at_any_scale(
    spark, n_campaigns
):
    ids = spark.range(0, n_campaigns, n_campaigns // 20_000).toDF("campaign_id")
    buckets = [row[0] for row in ids.select(campaign_bucket()).collect()]
    latest_5_pct_buckets = set(buckets[-1000:])
    assert sum(bucket in latest_5_pct_buckets for bucket in buckets) < 0.06 * len(
        buckets
    )
    assert len(set(buckets)) < 2000


def random_cells(rng: random.Random) -> list[str]:
    alphabet = [
        "a",
        " ",
        '"',
        ",",
        "\t",
        "\\",
        "#",
        "'",
        "é",
        "😀",
        "\ufeff",
        "\u2028",
        "\x85",
    ]
    characters = alphabet + rng.choice([[], ["\0", "\r", "\n", "\uffff"]])
    return [
        "".join(rng.choices(characters, k=rng.randint(0, 4))) for _ in RECORD_SCHEMA
    ]


def to_csv_line(
    rng: random.Random, cells: list[str], optional_quote_rate: float
) -> str:
    return ",".join(
        (
            '"' + cell.replace('"', '""') + '"'
            if set(cell) & set('",\r\n') or rng.random() < optional_quote_rate
            else cell
        )
        for cell in cells
    )


def test_csv_cells_round_trip_through_quoting_and_splitting(spark):
    rng = random.Random(2)
    cases = {}
    for _ in range(3000):
        cells = random_cells(rng)
        cases[to_csv_line(rng, cells, 0.3)] = tuple(cell or None for cell in cells)
    assert all(apply_to_values(spark, csv_line.has_record_shape, cases).values())
    assert apply_to_values(spark, csv_line.split_cells, cases) == cases


def test_plain_and_complex_csv_lines_are_cast_consistently(spark):
    rng = random.Random(4)
    cases = {}
    for _ in range(3000):
        cells = dict(zip(RECORD_SCHEMA, random_cells(rng)))
        expected = {name: cell or None for name, cell in cells.items()}
        for name in NUMERIC_FIELDS:
            numeric_type = float if RECORD_SCHEMA[name] == "double" else int
            typical_value = str(numeric_type(rng.uniform(-1e6, 1e6)))
            cells[name] = rng.choice(
                [typical_value] * 20 + ["", "007", "-0", " 5 ", "+5", "2147483647"]
            )
            expected[name] = numeric_type(cells[name]) if cells[name] else None
        cases[to_csv_line(rng, list(cells.values()), 0.05)] = tuple(expected.values())
    assert (
        500
        < sum(apply_to_values(spark, csv_line.is_plain_record, cases).values())
        < 2500
    )
    assert apply_to_values(spark, csv_line.typed_record, cases) == cases


def test_detects_malformed_quoting(spark):
    cases = {
        'a,"b,c",""': True,
        ",": True,
        'a"b': False,
        '"a"b': False,
        ' "a"': False,
        '"a': False,
        '"""': False,
    }
    assert apply_to_values(spark, csv_line.is_well_formed, cases) == cases


def test_long_field_is_not_truncated(spark):
    line = '"' + 'a"",' * 300_000 + '"' + "," * 15
    assert apply_to_values(spark, csv_line.has_record_shape, [line])[line]
    assert (
        apply_to_values(spark, csv_line.split_cells, [line])[line][0] == 'a",' * 300_000
    )
