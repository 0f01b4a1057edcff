import random

from promolake.session import create_local_dataframe
from promolake.sources.csv_files import csv_table
from tests.helpers import assert_same_rows


def test_csv_round_trip_preserves_special_characters(spark, warehouse):
    # Generate synthetic strings from characters that commonly break CSV parsing.
    rng = random.Random(1)
    alphabet = [
        "a",
        " ",
        '"',
        ",",
        "\t",
        "\\",
        "#",
        "é",
        "😀",
        "\ufeff",
        "\u2028",
        "\r",
        "\n",
        "\uffff",
        "\0",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, 4)))

    rows = [(generate_text(), number, generate_text()) for number in range(5000)]
    stored_df = warehouse.replace(
        csv_table("texts", "zone"),
        create_local_dataframe(spark, rows, "a string, number int, b string"),
    )
    assert_same_rows(stored_df, rows)
