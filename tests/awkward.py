"""Small input tables full of edge cases. All values, including the malformed ones, are synthetic test data.

The data is skewed: a third of the rows share one campaign and one location, and many rows are duplicated.
"""

import datetime
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from promolake.dimensions import DIMENSIONS
from promolake.schema import NUMERIC_FIELDS, RECORD_SCHEMA
from promolake.sources import inputs
from promolake.sources.topics import KEY_SCHEMA, VALUE_SCHEMA
from tests import plain_avro

INPUTS = {
    source.name: source
    for source in vars(inputs).values()
    if isinstance(source, inputs.Input)
}

NAN, INFINITY = float("nan"), float("inf")
START = datetime.datetime(2024, 12, 2, tzinfo=datetime.timezone.utc)
HEADER = ",".join(name.title() for name in RECORD_SCHEMA).replace("_Id", "_ID")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_EDGE_CASE_IDS = [0, -7, 300_000, 600_001, 2**40, 2**63 - 1, -(2**63)]
_EDGE_CASE_LOCATIONS = [
    "",
    " ",
    ' Øst, "Old" ',
    "ÅRE",
    "åre",
    "栖岚港",
    "back\\slash",
    "#1",
    "\tTab",
]
_EDGE_CASE_LOCATIONS += ["null", '""', "x" * 5000]
_EDGE_CASE_COSTS = [
    "",
    "pending",
    "€90.00",
    "($90.00)",
    "-$90.00",
    "$0.005",
    "-0.005",
    " $1,2,3 ",
    "1e3",
    "5.",
    ".5",
    "+7",
]
_EXTREME_COSTS = [
    "$9999999999999999.99",
    "$9999999999999999.995",
    "9" * 50,
    "\t5",
    "５",
]
_EDGE_CASE_DURATIONS = [
    "",
    "open",
    "30",
    "30 Days",
    " 45 days ",
    "-15 days",
    "1 day",
    "1 days5",
]
_EDGE_CASE_DURATIONS += ["2147483648 days", "3.0", "\t30"]
_EDGE_CASE_DATES = [
    "",
    "tbd",
    "03/14/2024",
    "2024-02-30",
    "2024-02-29",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05T00",
    "0000-01-01",
]
_EDGE_CASE_CELLS = ["", " 7 ", "+7", "-0", "1e2", "1.5", "412k", " ", "NaN", "1e999"]
_EDGE_CASE_CELLS += ["2147483648", "9" * 19, "0" * 30 + "1", "7d"]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "campaigns_raw": _inject_duplicates(
            rng, [_inject_nulls(rng, record(rng)) for _ in range(500)]
        ),
        "campaign_csv_lines": _generate_delivery_lines(rng),
        "campaign_topic": _generate_topic_records(rng),
        "campaign_messages": _generate_messages(rng),
        "campaign_facts": _inject_duplicates(
            rng, [_inject_nulls(rng, _generate_fact(rng)) for _ in range(500)]
        ),
        "dimension_members": _generate_members(),
        "deposit_calls": [
            {**_inject_nulls(rng, _generate_deposit_call(rng)), "call_id": call_id}
            for call_id in range(-20, 400)
        ],
    }


def write_tables(
    folder: Path, rows_by_table: dict[str, list[dict]], n_files: int = 3
) -> str:
    for name, rows in rows_by_table.items():
        for part in range(n_files):
            write_file(folder, name, f"part-{part}", rows[part::n_files])
    return str(folder)


def write_file(folder: Path, table: str, file_name: str, rows: list[dict]) -> None:
    path = Path(INPUTS[table].path(str(folder)))
    path.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUTS[table].columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path / f"{file_name}.parquet")


def record(rng: random.Random) -> dict:
    values = {
        dimension.record_column: _generate_spelling(rng, rng.choice(dimension.listed))
        for dimension in DIMENSIONS
    }
    values |= _generate_measures(rng) | {
        "campaign_id": _generate_campaign_id(rng),
        "duration": _maybe_edge_case(
            rng, f"{rng.choice([7, 15, 30, 45, 60])} days", _EDGE_CASE_DURATIONS
        ),
        "acquisition_cost": _maybe_edge_case(
            rng, f"${rng.randint(1, 20_000):,}.50", _EDGE_CASE_COSTS + _EXTREME_COSTS
        ),
        "location": rng.choice(
            ["Hotspot", f"Town {rng.randint(1, 4)}", rng.choice(_EDGE_CASE_LOCATIONS)]
        ),
        "date": _maybe_edge_case(
            rng,
            str(datetime.date(2023, 2, 1) + datetime.timedelta(rng.randint(0, 120))),
            _EDGE_CASE_DATES,
        ),
    }
    return {name: values[name] for name in RECORD_SCHEMA}


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.2
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_campaign_id(rng: random.Random) -> int:
    return _maybe_edge_case(
        rng,
        _maybe_edge_case(rng, rng.randint(1, 150), _EDGE_CASE_IDS, 0.1),
        [1000],
        1 / 3,
    )


def _generate_spelling(rng: random.Random, name: str) -> str:
    variants = [
        name.upper(),
        f"  {name} ",
        f"{name}\t",
        f"\xa0{name}",
        name[1:],
        f"{name}éé",
        "",
        "Small 1-2-3",
        "Fax",
    ]
    return _maybe_edge_case(rng, name, variants)


def _generate_measures(rng: random.Random) -> dict:
    return {
        "conversion_rate": _maybe_edge_case(
            rng, rng.randint(1, 9) / 100, [0.0, -0.0, 1.0, 5.0, 250.0, -1.0, NAN], 0.1
        ),
        "roi": _maybe_edge_case(
            rng, rng.randint(0, 12) / 2, [-0.0, -1.0, -0.5, NAN, INFINITY], 0.05
        ),
        "clicks": _maybe_edge_case(rng, rng.randint(0, 3), [-1, 2**31 - 1], 0.05),
        "impressions": _maybe_edge_case(
            rng, rng.randint(0, 2), [-1, 2**31 - 1, -(2**31)], 0.05
        ),
        "engagement_score": _maybe_edge_case(
            rng, rng.choice([50, 51]), [-1, 0, 100], 0.1
        ),
    }


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {
        name: _maybe_edge_case(rng, value, [None], 0.03) for name, value in row.items()
    }


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = [*rows, *rng.choices(rows, k=60), *[rows[0]] * 60, dict.fromkeys(rows[0])]
    return rng.sample(rows, len(rows))


def _generate_fact(rng: random.Random) -> dict:
    cost = _maybe_edge_case(
        rng,
        rng.randint(90, 110),
        ["0", "-5.25", "12345.67", "9999999999999999.99"],
        0.1,
    )
    month = rng.choice(
        [(2022, 1), (2022, 3), (2022, 12), (2023, 1), (2023, 2), (2023, 3)]
    )
    return {
        **{
            dimension.id_column: _maybe_edge_case(rng, rng.randint(1, 9), [5], 0.4)
            for dimension in DIMENSIONS
        },
        **_generate_measures(rng),
        "campaign_id": _generate_campaign_id(rng),
        "duration": rng.choice([15, 30, 45, 60, 1, 0, -15, 366, 367]),
        "acquisition_cost": Decimal(cost),
        "location": rng.choice(
            [
                "hotspot",
                "town",
                rng.choice([*_EDGE_CASE_LOCATIONS, "two\nlines", "cr\rlf\r\n"]),
            ]
        ),
        "date": datetime.date(*month, rng.choice([1, 2, 28])),
    }


def _generate_members() -> list[dict]:
    """Generate dimension members with edge cases: no languages, names shared by several ids, and an empty name."""
    members = [
        (dimension.name, member_id, name)
        for dimension in DIMENSIONS
        for member_id, name in enumerate(dimension.listed, start=1)
        if dimension.name != "language"
    ]
    members += [
        ("channel", 7, "Email"),
        ("channel", 0, " YOUTUBE "),
        ("company", 8, ""),
        ("region", 9, "Fax"),
    ]
    return [dict(zip(inputs.MEMBERS.columns, member)) for member in members]


def _generate_csv_line(rng: random.Random, values: dict) -> str:
    cells = {
        name: "" if value is None else str(value) for name, value in values.items()
    }
    numeric_field = rng.choice(NUMERIC_FIELDS)
    cells[numeric_field] = _maybe_edge_case(rng, cells[numeric_field], _EDGE_CASE_CELLS)
    line = ",".join(
        (
            '"' + cell.replace('"', '""') + '"'
            if set(cell) & set('",') or rng.random() < 0.03
            else cell
        )
        for cell in cells.values()
    )
    malformed = ["", " ", line[:40], line + ",", '"' + line, line + '"', '"1"x' + line]
    malformed += [HEADER, "\ufeff" + HEADER, "," * 15]
    return _maybe_edge_case(rng, line, malformed, 0.15)


def _generate_delivery_lines(rng: random.Random) -> list[dict]:
    day_by_file = {
        "a.csv": 0,
        "B.csv": 0,
        "c.csv": 7,
        "c.csv.tmp": 10,
        "d.CSV": 12,
        "e.csv": 21,
        "é.csv": 21,
        "f.csv": 28,
    }
    record_pool = [record(rng) for _ in range(90)]
    lines = [("only_header.csv", 14, 1, HEADER)]
    for name, day in day_by_file.items():
        file_lines = [
            HEADER,
            *(
                _generate_csv_line(rng, values)
                for values in rng.sample(record_pool, 60)
            ),
        ]
        lines += [
            (name, day, line_no, text)
            for line_no, text in enumerate(file_lines, start=1)
        ]
    return [
        {
            "file_name": name,
            "delivered_on": START.date() + datetime.timedelta(day),
            "line_no": line_no,
            "line_text": text,
        }
        for name, day, line_no, text in rng.sample(lines, len(lines))
    ]


def _generate_topic_records(rng: random.Random) -> list[dict]:
    records, offsets = [], {0: 0, 3: 65_500, 9: 2**40}
    for _ in range(400):
        values = record(rng)
        partition = rng.choice(list(offsets))
        key = plain_avro.encode(KEY_SCHEMA, values)
        value = plain_avro.encode(VALUE_SCHEMA, values)
        offsets[partition] += _maybe_edge_case(rng, 1, [2, 5, 70_000, 200_000], 0.1)
        malformed = [
            None,
            b"",
            value[:3],
            value[:5],
            b"{}" + value,
            key,
            value[:-4],
            value + b"\0",
            value[:-1] + b"\xff",
        ]
        records.append(
            {
                "partition_no": partition,
                "offset_no": offsets[partition],
                "sent_at": START
                + datetime.timedelta(
                    hours=rng.randint(0, 72), microseconds=rng.choice([0, -1])
                ),
                "msg_key": _maybe_edge_case(
                    rng, key, [None, b"", key + b"\0", key[:5] + b"\x05", value], 0.1
                ),
                "msg_value": _maybe_edge_case(rng, value, malformed),
            }
        )
    return rng.sample(records, len(records))


def _generate_messages(rng: random.Random) -> list[dict]:
    constant_measures = {
        "conversion_rate": NAN,
        "roi": 1.5,
        "clicks": 1,
        "impressions": 1,
        "engagement_score": 50,
    }
    reports = []
    for _ in range(500):
        sent_at = START + datetime.timedelta(
            minutes=30 * rng.randint(0, 200),
            microseconds=_maybe_edge_case(rng, 0, [1, -1]),
        )
        reports.append(
            {
                **record(rng),
                **_maybe_edge_case(rng, {}, [constant_measures], 0.4),
                "sent_at": sent_at,
            }
        )
    sent = [*reports, *rng.choices(reports, k=100), *[reports[0]] * 150]
    delays = [
        datetime.timedelta(seconds=seconds)
        for seconds in (-1, 5, 600, 600.000001, 9000, 200_000)
    ]
    return [
        {
            **report,
            "message_id": message_id,
            "received_at": report["sent_at"] + rng.choice(delays),
        }
        for message_id, report in zip(
            rng.sample(range(10_000), len(sent)), rng.sample(sent, len(sent))
        )
    ]


def _generate_deposit_call(rng: random.Random) -> dict:
    string_columns = [
        name
        for name, dtype in inputs.DEPOSIT_CALLS.columns.items()
        if dtype == "string"
    ]
    call = {
        name: _maybe_edge_case(
            rng, rng.choice(["a", "b"]), [" A ", "", "unknown", "a=b", "a\t"]
        )
        for name in string_columns
    }
    subscribed = rng.random() < (0.7 if call["poutcome"] == "a" else 0.1)
    return call | {
        "client_id": rng.randint(1, 120),
        "age": rng.choice([-5, 0, 19, 30, 39, 101]),
        "credit": "no",
        "y": _maybe_edge_case(
            rng, " YES" if subscribed else "no", [None, None, "call back", ""], 0.3
        ),
    }
