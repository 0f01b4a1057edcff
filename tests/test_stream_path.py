"""Tests for the streaming producer and consumer against a reference Avro codec."""

import io
import json

import pytest

from promolake.functions.avro import AvroSchema
from promolake.plans.cleaning import clean
from promolake.session import create_local_dataframe
from promolake.sources import inputs, registry, topics
from promolake.sources.csv_files import stream_delivery_lines
from promolake.sources.topics import KEY_SCHEMA, VALUE_SCHEMA, folder_topic
from promolake.streaming import consumer, producer, stream_run
from promolake.streaming.sinks import run_streams
from tests import awkward, plain_avro
from tests.helpers import (
    ONE_FILE_PER_BATCH,
    assert_same_rows,
    get_expected_result,
    read_input_rows,
    to_local_path,
    delete_last_commits,
    reopen_warehouse,
    settings,
    write_delivery_files,
)


def get_decodable_records(data_dir: str) -> list[tuple]:
    values = [
        plain_avro.decode(VALUE_SCHEMA, row["msg_value"])
        for row in read_input_rows(inputs.TOPIC_RECORDS, data_dir)
    ]
    return [tuple(value.values()) for value in values if value]


def get_rejection_reason(key: bytes | None, value: bytes | None) -> str | None:
    if value is None:
        return "no_value"
    if len(value) < 5 or value[0] != 0:
        return "bad_frame"
    if int.from_bytes(value[1:5], "big") != 2:
        return "unknown_schema"
    record = plain_avro.decode(VALUE_SCHEMA, value)
    if record is None:
        return "bad_body"
    return None if key == plain_avro.encode(KEY_SCHEMA, record) else "bad_key"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_published_bytes_match_reference_encoding(spark, data_dir):
    expected = [
        (
            record["campaign_id"],
            *[
                plain_avro.encode(schema, record).hex()
                for schema in (KEY_SCHEMA, VALUE_SCHEMA)
            ],
        )
        for record in get_expected_result("stream_end_to_end", data_dir).to_pylist()
    ]
    assert_same_rows(
        producer.stream_publish_campaigns(spark, data_dir).drop("partition_no"),
        expected,
    )


def test_each_campaign_maps_to_one_partition_and_all_partitions_are_used(
    spark, medium_dir
):
    published_df = producer.stream_publish_campaigns(spark, medium_dir)
    assignments = {
        (row.campaign_id, row.partition_no) for row in published_df.collect()
    }
    partitions = [partition for _, partition in assignments]
    assert len(dict(assignments)) == len(assignments) >= 1000
    assert set(partitions) == set(range(10))
    assert max(map(partitions.count, range(10))) <= len(assignments) / 5


def test_drained_records_match_reference_decoding(spark, data_dir):
    assert_same_rows(
        consumer.stream_drain_to_csv(spark, data_dir), get_decodable_records(data_dir)
    )


def test_records_of_both_registered_schemas_are_decoded(spark, medium_dir):
    expected = [
        (row["record_id"], schema.schema_id, *record.values())
        for row in read_input_rows(inputs.TOPIC_RECORDS, medium_dir)
        for schema in (VALUE_SCHEMA, topics.NARROW_VALUE_SCHEMA)
        if (record := plain_avro.decode(schema, row["msg_value"]))
    ]
    assert {row[1] for row in expected} == {2, 7}
    assert_same_rows(consumer.stream_decode_by_schema_id(spark, medium_dir), expected)


def test_batch_and_stream_records_are_cleaned_together(spark, small_dir):
    batch_records = [
        tuple(row.values())[1:]
        for row in get_expected_result("weekly_csv_ingest", small_dir).to_pylist()
    ]
    combined_df = create_local_dataframe(
        spark,
        batch_records + get_decodable_records(small_dir),
        inputs.RAW_CAMPAIGNS.ddl,
    )
    assert_same_rows(
        stream_run.clean_batch_and_stream(spark, small_dir),
        clean(combined_df).toArrow(),
    )


def test_invalid_records_are_quarantined_with_reason(spark, data_dir):
    expected = [
        (
            row["partition_no"],
            row["offset_no"],
            reason,
            None if row["msg_value"] is None else len(row["msg_value"]),
        )
        for row in read_input_rows(inputs.TOPIC_RECORDS, data_dir)
        if (reason := get_rejection_reason(row["msg_key"], row["msg_value"]))
    ]
    assert len({row[2] for row in expected}) == 5
    assert_same_rows(consumer.stream_topic_quarantine(spark, data_dir), expected)


def test_quarantine_stores_original_bytes_exactly_once(spark, warehouse, awkward_dir):
    records = inputs.TOPIC_RECORDS.stream(spark, awkward_dir, ONE_FILE_PER_BATCH)
    run_streams(consumer.build_quarantine_job(warehouse, records))
    delete_last_commits(warehouse)
    run_streams(consumer.build_quarantine_job(reopen_warehouse(warehouse), records))
    messages = [
        (row["msg_key"], row["msg_value"])
        for row in read_input_rows(inputs.TOPIC_RECORDS, awkward_dir)
    ]
    quarantined_df = warehouse.read(consumer.FAULTY_RECORDS).select(
        "msg_key", "msg_value"
    )
    assert_same_rows(
        quarantined_df,
        [message for message in messages if get_rejection_reason(*message)],
    )


def test_drain_reports_counts_quarantines_bad_records_and_exports_one_file(
    spark, warehouse, awkward_dir
):
    counts = consumer.drain(
        warehouse, inputs.TOPIC_RECORDS.stream(spark, awkward_dir, ONE_FILE_PER_BATCH)
    )
    expected = get_decodable_records(awkward_dir)
    assert counts == {"fetched": 400, "landed": len(expected)}
    assert warehouse.read(consumer.UNREADABLE_RECORDS).count() == 400 - len(expected)
    (path,) = to_local_path(consumer.export_drained(warehouse)).glob("*.csv")
    assert path.read_text("utf-8").startswith("campaign_id,company,")
    assert_same_rows(
        warehouse.read(consumer.DRAINED_CAMPAIGNS_FILE).fillna(""), expected
    )


def test_drain_commit_size_is_constant_across_batches(
    spark, warehouse, small_dir, tmp_path
):
    rows = read_input_rows(inputs.TOPIC_RECORDS, small_dir)
    for file_index in range(12):
        awkward.write_file(
            tmp_path,
            inputs.TOPIC_RECORDS.name,
            f"arrival-{file_index}",
            rows[file_index::12],
        )
    records = inputs.TOPIC_RECORDS.stream(spark, str(tmp_path), ONE_FILE_PER_BATCH)
    consumer.drain(warehouse, records)
    delete_last_commits(warehouse)
    consumer.drain(warehouse, records)

    assert_same_rows(
        consumer.read_drained_records(warehouse), get_decodable_records(small_dir)
    )
    commits = list(
        to_local_path(warehouse.root(consumer.DRAINED_CAMPAIGNS)).glob("loads/*")
    )
    sizes = {
        sum(path.stat().st_size for path in commit.rglob("*") if path.is_file())
        for commit in commits
    }
    assert len(commits) == 12 and len(sizes) == 1
    assert warehouse.version(consumer.DRAINED_CAMPAIGNS).folder == "v000001"


def test_draining_empty_topic_writes_no_files(spark, warehouse, empty_dir):
    assert (
        consumer.drain(warehouse, inputs.TOPIC_RECORDS.stream(spark, empty_dir))[
            "fetched"
        ]
        == 0
    )
    assert consumer.export_drained(warehouse) is None
    assert not (to_local_path(warehouse.base) / "raw").exists()


def test_producer_and_consumer_restart_without_data_loss_or_duplicates(
    spark, warehouse, awkward_dir
):
    lines = inputs.DELIVERY_LINES.stream(spark, awkward_dir, ONE_FILE_PER_BATCH)
    topic = folder_topic(warehouse)
    expected = get_expected_result("stream_end_to_end", awkward_dir)
    assert not consumer.drain(warehouse, topic.stream(spark))

    counts = stream_run.run_stream_pipeline(warehouse, lines, topic)
    assert counts["delivered"] == counts["landed"] == expected.num_rows
    assert (
        counts["delivered"] + counts["failed"]
        == get_expected_result("split_lines", awkward_dir).num_rows
    )

    delete_last_commits(warehouse)
    reopened = reopen_warehouse(warehouse)
    stream_run.run_stream_pipeline(reopened, lines, topic)
    assert not stream_run.run_stream_pipeline(reopened, lines, topic)
    assert_same_rows(consumer.read_drained_records(reopened), expected)
    assert reopened.read(producer.UNPUBLISHED_LINES).count() == counts["failed"]


def test_pipeline_replays_delivery_files_from_disk(
    spark, warehouse, small_dir, tmp_path
):
    lines = stream_delivery_lines(
        spark, write_delivery_files(small_dir, tmp_path / "deliveries")
    )
    stream_run.run_stream_pipeline(warehouse, lines, folder_topic(warehouse))
    assert_same_rows(
        consumer.read_drained_records(warehouse),
        get_expected_result("stream_end_to_end", small_dir),
    )


def test_exchange_reports_folder_transport_without_broker(spark, small_dir):
    report = stream_run.stream_broker_exchange(spark, small_dir).collect()
    assert all(
        row.transport == "folder" and row.n_published == row.n_landed for row in report
    )
    assert (
        sum(row.n_landed for row in report)
        == get_expected_result("stream_end_to_end", small_dir).num_rows
    )


def test_exchange_rerun_with_same_folder_is_noop(spark, small_dir, tmp_path, caplog):
    with settings(spark, {stream_run.EXCHANGE_FOLDER_SETTING: str(tmp_path)}):
        first_report = stream_run.stream_broker_exchange(spark, small_dir).toArrow()
        with caplog.at_level("INFO", "promolake"):
            assert_same_rows(
                stream_run.stream_broker_exchange(spark, small_dir), first_report
            )
    assert first_report.num_rows and "Published 0 records and landed 0" in caplog.text


def test_broker_exchange_requires_persistent_folder(spark, small_dir):
    # The hostname is a placeholder.
    with settings(
        spark, {topics.SERVERS_SETTING: "broker.invalid:9092"}
    ), pytest.raises(ValueError, match="Folder"):
        stream_run.stream_broker_exchange(spark, small_dir)


def test_each_record_is_decoded_with_its_writer_schema(
    spark, warehouse, small_dir, tmp_path, monkeypatch
):
    # The hostnames and the other producers' schemas are placeholders, and the registry responses are stubbed.
    narrow_fields = {**VALUE_SCHEMA.fields, "campaign_id": "int"}
    compatible_schema = AvroSchema(
        "Report",
        7,
        {name.title(): narrow_fields[name] for name in reversed(narrow_fields)},
    )
    unrelated_schema = AvroSchema("Note", 8, {"Company": "string"})
    schemas = dict(
        enumerate([VALUE_SCHEMA, compatible_schema, unrelated_schema], start=1)
    )
    responses = {
        str(version): {
            "id": schema.schema_id,
            "schema": json.dumps(schema.definition()),
        }
        for version, schema in schemas.items()
    }

    def fake_urlopen(request, timeout):
        assert request.data is None
        return io.StringIO(
            json.dumps(
                responses.get(request.full_url.rpartition("/")[2], list(schemas))
            )
        )

    monkeypatch.setattr(registry, "urlopen", fake_urlopen)
    with settings(
        spark,
        {
            topics.SERVERS_SETTING: "broker.invalid",
            topics.REGISTRY_SETTING: "http://schemas.invalid",
        },
    ):
        topic = topics.get_configured_topic(warehouse, publishing=False)

    values = next(
        record for record in get_decodable_records(small_dir) if record[0] < 2**31
    )
    record = {
        alias: value
        for name, value in zip(narrow_fields, values)
        for alias in (name, name.title())
    }
    messages = [
        {"msg_value": plain_avro.encode(schema, record)} for schema in schemas.values()
    ]
    awkward.write_file(tmp_path, inputs.TOPIC_RECORDS.name, "mixed", messages)
    consumer.drain(
        warehouse,
        inputs.TOPIC_RECORDS.stream(spark, str(tmp_path)),
        topic.value_schemas,
    )
    assert_same_rows(consumer.read_drained_records(warehouse), [values, values])
    assert_same_rows(
        warehouse.read(consumer.UNREADABLE_RECORDS).select("reason"),
        [("unknown_schema",)],
    )


def test_broker_topic_gets_schema_ids_from_registry(spark, warehouse, monkeypatch):
    # The hostnames are placeholders, and the registry responses are stubbed.
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.StringIO(json.dumps({"id": 40 + len(requests)}))

    monkeypatch.setattr(registry, "urlopen", fake_urlopen)
    with settings(spark, {topics.SERVERS_SETTING: "broker.invalid:9092"}):
        with pytest.raises(ValueError, match="schemaRegistryUrl"):
            topics.get_configured_topic(warehouse)
        with settings(spark, {topics.REGISTRY_SETTING: "http://registry.invalid/"}):
            topic = topics.get_configured_topic(warehouse)

    assert (topic.key_schema.frame, topic.value_schema.frame) == (
        b"\0\0\0\0\x29",
        b"\0\0\0\0\x2a",
    )
    assert (
        requests[1].full_url
        == "http://registry.invalid/subjects/campaigns-value/versions"
    )
    assert json.loads(json.loads(requests[0].data)["schema"])["fields"] == [
        {"name": "campaign_id", "type": "long"}
    ]
    assert (
        topic.writer_options().items()
        >= {"topic": "campaigns", "kafka.acks": "1", "kafka.retries": "15"}.items()
    )
    assert topic.reader_options(spark)["startingOffsets"] == "earliest"


def test_kafka_column_mapping_round_trips(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = topics.from_kafka_columns(
        create_local_dataframe(
            spark, [(b"k", b"v", "campaigns", 3, 17, None)], kafka_schema
        )
    )
    assert dict(records.dtypes) == inputs.TOPIC_RECORDS.columns
    assert topics.to_kafka_columns(records).first().asDict() == {
        "partition": 3,
        "key": b"k",
        "value": b"v",
    }
