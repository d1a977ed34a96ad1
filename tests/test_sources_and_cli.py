from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest

from hearthwatt.cli import build_parser, main
from hearthwatt.jobs import get_all_jobs
from hearthwatt.model import ENERGY_BILLS, TOPIC_RECORDS
from hearthwatt.sources.scratch import get_scratch_dir
from hearthwatt.sources.topics import Topics, from_kafka
from hearthwatt.sources.warehouse import Warehouse
from tests.support.compare import to_sorted_rows
from tests.support.tables import parse_utc, create_df_from_tuples


def test_kafka_options_start_at_earliest_offset_and_tolerate_data_loss():
    # The broker addresses are placeholders; no connection is made.
    options = Topics("kafka://one:9092,two:9092", "meters", "site.").kafka_options(
        bytes_per_batch=1_500
    )
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert options["subscribe"] == "site.meters"
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    assert options["maxOffsetsPerTrigger"] == "10"
    assert (
        Topics("kafka://one:9092", prefix="site.").kafka_options()["subscribePattern"]
        == r"site\..*"
    )


def test_consumer_options_are_parsed_from_url_query_string():
    # The broker address is a placeholder; no connection is made.
    options = Topics("kafka://one:9092?group.id=meters&client.rack=a").kafka_options()
    consumer_options = {
        name: value
        for name, value in options.items()
        if name.startswith(("kafka.", "group"))
    }
    assert consumer_options == {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.group.id": "meters",
        "kafka.client.rack": "a",
    }


def test_kafka_records_are_mapped_to_archive_schema(spark):
    ddl = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    records_df = from_kafka(
        create_df_from_tuples(
            spark, ddl, [(b"H", b"{}", "site", 2, 7, parse_utc("2024-01-01"), 0)]
        )
    )
    assert records_df.schema == TOPIC_RECORDS.schema
    assert to_sorted_rows(records_df) == [
        ("site", 2, 7, parse_utc("2024-01-01"), "H", b"{}")
    ]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in get_all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "source" in capsys.readouterr().out


def test_cli_defaults_billing_day_to_today_and_limits_batch_size(capsys):
    start_date = datetime.now(UTC).date()
    parse = build_parser().parse_args
    assert (
        start_date
        <= parse(["tariff_revenue", "tables"]).billing_day
        <= datetime.now(UTC).date()
    )
    assert parse(
        ["solar_anomalies", "tables", "--target", "t", "--before", "2024-01-02"]
    ).before == date(2024, 1, 2)
    assert parse(["stream_dedup", "tables", "--target", "t"]).bytes_per_batch > 0
    with pytest.raises(SystemExit, match="2"):
        parse(["stream_energy_by_home", "tables", "--target", "t"])
    assert "required: --billing-day" in capsys.readouterr().err


def test_cli_runs_batch_job_and_writes_output(spark, awkward, tmp_path, target):
    output = str(tmp_path / "result")
    main(
        [
            "energy_bills_from_readings",
            awkward,
            "--target",
            target,
            "--billing-day",
            "2024-03-01",
            "--output",
            output,
        ]
    )
    bills_df = Warehouse(spark, target).read(ENERGY_BILLS)
    output_count = spark.read.parquet(output).count()
    assert to_sorted_rows(
        bills_df.selectExpr("count(*)", "max(billing_period_end)")
    ) == [(output_count, date(2024, 3, 1))]
