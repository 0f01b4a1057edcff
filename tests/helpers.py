"""Test helpers for comparing results and querying a data directory with DuckDB."""

import math
import os
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from promolake import expected
from promolake.operators.joins import BROADCAST_LIMIT_SETTING
from promolake.sources import inputs
from promolake.sources.warehouse import Warehouse
from tests.awkward import INPUTS

ONE_FILE_PER_BATCH = {"maxFilesPerTrigger": "1"}

# Force large-table execution plans on small tables: no broadcast joins and no shuffle partition coalescing.
CLUSTER_LIKE_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def run_cases_concurrently(
    request, action: Callable[[str], object]
) -> dict[str, Future]:
    """Run `action` to completion for the `name` parameter of each selected test that uses the requesting fixture.

    Cases run concurrently, as one small job leaves most cores idle. Each test gets its result or error from its future.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
        return {name: pool.submit(action, name) for name in dict.fromkeys(names)}


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name, source in INPUTS.items():
            path = Path(source.path(data_dir))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def get_expected_result(name: str, data_dir: str) -> pa.Table:
    return query_duckdb(data_dir, expected.sql(name))


def read_input_rows(source, data_dir: str) -> list[dict]:
    return pq.read_table(source.path(data_dir)).to_pylist()


def write_delivery_files(data_dir: str, folder: Path) -> str:
    """Reconstruct the delivered files from the delivery lines table."""
    folder.mkdir()
    for line in sorted(
        read_input_rows(inputs.DELIVERY_LINES, data_dir),
        key=lambda line: line["line_no"],
    ):
        with open(folder / line["file_name"], "ab") as file:
            file.write(line["line_text"].encode() + b"\r\n")
    return str(folder)


def assert_same_rows(actual, wanted) -> None:
    """Assert that a result matches an Arrow table or list of tuples: in any order, duplicates included, within float tolerance."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    if isinstance(wanted, pa.Table):
        assert actual.column_names == wanted.column_names
        wanted = _to_tuples(wanted)
    got = sorted(_to_tuples(actual), key=_sort_key)
    wanted = sorted(wanted, key=_sort_key)
    for got_row, wanted_row in zip(got, wanted):
        assert len(got_row) == len(wanted_row) and all(
            map(_is_close, got_row, wanted_row)
        ), (got_row, wanted_row)
    assert len(got) == len(wanted)


def create_warehouse(spark, base: Path | str) -> Warehouse:
    return Warehouse(spark, str(base), f"test_{uuid.uuid4().hex}")


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the same warehouse files with an empty catalog, as a new process would."""
    return create_warehouse(warehouse.spark, warehouse.base)


def delete_last_commits(warehouse: Warehouse) -> None:
    """Simulate each stream crashing after writing its last micro-batch but before committing it to the checkpoint."""
    for commits_dir in to_local_path(warehouse.base).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_bytes(df) -> int:
    """Return the total uncompressed bytes shuffled to compute the DataFrame."""

    def sum_shuffle_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
        return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark, values: dict[str, str]):
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
