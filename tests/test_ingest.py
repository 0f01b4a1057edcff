import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from promolake.plans import header_ingest, ingest
from promolake.schema import RECORD_SCHEMA
from promolake.session import create_local_dataframe
from promolake.sources import inputs
from promolake.sources.csv_files import read_delivery_lines, stream_delivery_lines
from promolake.sources.topics import folder_topic
from promolake.sources.warehouse import Warehouse
from promolake.streaming import consumer, producer, stream_run
from tests.helpers import (
    assert_same_rows,
    get_expected_result,
    read_input_rows,
    settings,
    write_delivery_files,
)

VALID_LINE = "1,TechCorp,Email,All Ages,30 days,Email,0.04,$5,1.5,Town,German,10,20,30,Foodies,2024-01-02"
HEADER = ",".join(RECORD_SCHEMA)


def record(campaign_id: int) -> str:
    return f"{campaign_id}{VALID_LINE[1:]}"


def write_input_files(folder: Path, files: dict[str, list[str]]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines), "utf-8")
    return str(folder)


def test_reports_each_rejection_reason(spark):
    # Synthetic malformed lines.
    cases = {
        VALID_LINE.replace("Town", 'To"wn'): ("bad_quoting", None),
        VALID_LINE + ",extra": ("field_count", None),
        " ": ("field_count", None),
        VALID_LINE.replace("10,20", "412k,x"): ("bad_number", "clicks"),
        VALID_LINE.replace(",20,", ",2147483648,"): ("bad_number", "impressions"),
        VALID_LINE.replace("1.5", "1e999"): ("bad_number", "roi"),
    }
    texts = ["any header", "", VALID_LINE, VALID_LINE.replace("0.04", ""), *cases]
    rows = [
        ("a.csv", datetime.date(2024, 1, 1), line_no, text)
        for line_no, text in enumerate(texts, start=1)
    ]
    lines = create_local_dataframe(spark, rows, inputs.DELIVERY_LINES.ddl)
    assert {
        row.line_text: (row.reason, row.bad_column)
        for row in ingest.rejected_lines(lines).collect()
    } == cases
    assert_same_rows(
        ingest.parse_accepted_records(lines).select("line_no", "conversion_rate"),
        [(3, 0.04), (4, None)],
    )


def test_ingest_quarantines_logs_and_is_idempotent(
    spark, warehouse, awkward_dir, caplog
):
    lines = inputs.DELIVERY_LINES.read(spark, awkward_dir)
    ingest.run_ingest(warehouse, lines)
    landed = ingest.run_ingest(warehouse, lines)
    assert_same_rows(landed, get_expected_result("weekly_csv_ingest", awkward_dir))
    assert_same_rows(
        warehouse.read(ingest.REJECTED_LINES),
        get_expected_result("csv_rejected_lines", awkward_dir),
    )
    assert all("/warehouse/raw/" in path for path in landed.inputFiles())
    assert_same_rows(
        warehouse.read(ingest.SKIPPED_FILES).select("file_name"),
        [("d.CSV",), ("c.csv.tmp",)],
    )
    assert "Skipped 2 files" in caplog.text and "skipped_files" in caplog.text


def test_records_every_skipped_file(spark, warehouse, tmp_path, caplog):
    names = [f"copy-{i}.bak" for i in range(150)]
    ingest.run_ingest(
        warehouse,
        read_delivery_lines(
            spark,
            write_input_files(tmp_path / "in", dict.fromkeys(names, [VALID_LINE])),
        ),
    )
    assert_same_rows(
        warehouse.read(ingest.SKIPPED_FILES).select("file_name"),
        [(name,) for name in names],
    )
    assert "Skipped 150 files" in caplog.text


def test_failed_ingest_leaves_table_unchanged(spark, warehouse, small_dir):
    lines = inputs.DELIVERY_LINES.read(spark, small_dir)
    ingest.run_ingest(warehouse, lines)
    failing_text = F.when(F.col("line_no") == 9, F.raise_error("unreadable")).otherwise(
        F.col("line_text")
    )
    with pytest.raises(PySparkException):
        ingest.run_ingest(warehouse, lines.withColumn("line_text", failing_text))
    assert_same_rows(
        warehouse.read(ingest.LANDED_CAMPAIGNS),
        get_expected_result("weekly_csv_ingest", small_dir),
    )


def test_incremental_ingest_preserves_existing_files(spark, warehouse, small_dir):
    lines = inputs.DELIVERY_LINES.read(spark, small_dir)
    records = ingest.parse_accepted_records(lines)
    is_latest = F.col("delivered_on") == records.agg(F.max("delivered_on")).first()[0]
    existing_files = set(
        ingest.ingest_new_deliveries(warehouse, lines.filter(~is_latest)).inputFiles()
    )
    for _ in range(2):
        landed = ingest.ingest_new_deliveries(warehouse, lines.filter(is_latest))
        assert existing_files < set(landed.inputFiles())
        assert landed.count() == records.count()


def test_late_file_is_added_to_its_partition_and_rerun_is_noop(
    spark, warehouse, tmp_path
):
    files = {
        "a_2024-01-01.csv": [HEADER, record(1), record(2), "cut short"],
        "b_2024-01-08.csv": [HEADER, record(3)],
        "c_2024-01-01.csv": [HEADER, record(4)],
    }
    for name, lines in files.items():
        ingest.ingest_new_deliveries(
            warehouse,
            read_delivery_lines(
                spark, write_input_files(tmp_path / name[0], {name: lines})
            ),
        )
    existing_files = set(warehouse.read(ingest.LANDED_DELIVERIES).inputFiles())

    landed = ingest.ingest_new_deliveries(
        warehouse,
        read_delivery_lines(spark, write_input_files(tmp_path / "all", files)),
    )
    assert set(landed.inputFiles()) == existing_files
    assert_same_rows(landed.select("campaign_id"), [(1,), (2,), (3,), (4,)])
    assert_same_rows(
        warehouse.read(ingest.REJECTED_DELIVERY_LINES).select("line_no", "line_text"),
        [(4, "cut short")],
    )
    assert_same_rows(
        warehouse.read(ingest.DELIVERY_RECEIPTS).select("file_name", "n_accepted"),
        list(zip(files, (2, 1, 1))),
    )


def test_retry_after_failed_receipt_write_does_not_duplicate_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    def failing_append(*_):
        raise InterruptedError

    lines = read_delivery_lines(
        spark,
        write_input_files(tmp_path / "in", {"a_2024-01-01.csv": [HEADER, record(1)]}),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "append", failing_append)
        ingest.ingest_new_deliveries(warehouse, lines)
    assert (
        ingest.ingest_new_deliveries(warehouse, lines).count()
        == warehouse.read(ingest.DELIVERY_RECEIPTS).count()
        == 1
    )


def test_line_numbers_are_correct_across_file_splits(spark, small_dir, tmp_path):
    folder = write_delivery_files(small_dir, tmp_path / "in")
    input_lines = read_input_rows(inputs.DELIVERY_LINES, small_dir)
    expected = [
        (line["file_name"], line["delivered_on"], line["line_no"], line["line_text"])
        for line in input_lines
        if line["file_name"].endswith(".csv") and line["line_no"] > 1
    ]
    non_csv_files = {
        (line["file_name"],)
        for line in input_lines
        if not line["file_name"].endswith(".csv")
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines = read_delivery_lines(spark, folder)
        assert_same_rows(lines.filter("line_no > 1"), expected)
        assert_same_rows(
            lines.filter("line_no IS NULL").select("file_name"), list(non_csv_files)
        )
    assert non_csv_files and lines.inputFiles()


def test_batch_and_stream_agree_on_missing_quoted_and_repeated_headers(
    spark, warehouse, tmp_path
):
    files = {
        "headerless.csv": [record(7), record(8)],
        "quoted.csv": [
            ",".join(f'"{name.title()}"' for name in RECORD_SCHEMA),
            record(1),
        ],
        "repeated.csv": [HEADER, record(2), HEADER, record(3)],
        "swapped.csv": [
            HEADER.replace("location,language", "language,location"),
            record(4),
        ],
    }
    folder = write_input_files(tmp_path / "in", files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        landed = ingest.ingest_new_deliveries(
            warehouse, read_delivery_lines(spark, folder)
        )
        stream_run.run_stream_pipeline(
            warehouse, stream_delivery_lines(spark, folder), folder_topic(warehouse)
        )

    for records in (landed, consumer.read_drained_records(warehouse)):
        assert_same_rows(records.select("campaign_id"), [(1,), (2,), (3,), (4,), (8,)])
    for quarantine_table in (
        ingest.REJECTED_DELIVERY_LINES,
        producer.UNPUBLISHED_LINES,
    ):
        assert_same_rows(
            warehouse.read(quarantine_table).select("file_name", "line_no"),
            [("repeated.csv", 3)],
        )
    header_mismatches = warehouse.read(ingest.DELIVERY_RECEIPTS).filter(
        "header_differs"
    )
    assert_same_rows(
        header_mismatches.select("file_name"), [("headerless.csv",), ("swapped.csv",)]
    )


def test_maps_columns_by_header_per_file(spark, warehouse, tmp_path):
    # Synthetic malformed lines.
    files = {
        "other.csv": [
            'note," CLICKS ",company,Campaign_ID,company',
            "x, 5 ,,9,Late",
            "x,5k,A,9,B",
            "x,5",
            'x,5,A",9,',
        ],
        "no_id.csv": ["company,clicks", "A,1"],
        "usual.csv": [HEADER, VALID_LINE],
    }
    lines = read_delivery_lines(
        spark, write_input_files(tmp_path / "in", files)
    ).withColumn("line_id", F.col("line_no"))
    landed = header_ingest.ingest_by_header(warehouse, lines)
    expected = [(True, 9, "", 5, None), (False, 1, "TechCorp", 10, "Town")]
    assert_same_rows(
        landed.select("header_differs", "campaign_id", "company", "clicks", "location"),
        expected,
    )
    reasons = [("bad_number",), ("field_count",), ("bad_quoting",), ("bad_header",)]
    assert_same_rows(
        warehouse.read(header_ingest.REJECTED_LINES).select("reason"), reasons
    )
    layout = (
        warehouse.read(header_ingest.FILE_LAYOUTS)
        .filter("file_name = 'other.csv'")
        .first()
    )
    assert layout.unknown_columns == ["note"] and len(layout.missing_columns) == 13
