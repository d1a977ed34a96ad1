"""Streams end with the same tables however their input is cut into batches, and whenever they stop."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthwatt.model import ANOMALY_LOG, BATTERIES, GENERATORS, READINGS, TOPIC_RECORDS
from hearthwatt.sources.warehouse import Transaction, Warehouse
from hearthwatt.streaming.alerts import (
    LATE_TRIGGERS,
    stream_alert_throttle,
    stream_anomaly_confirmation,
)
from hearthwatt.streaming.devices import (
    stream_dedup,
    stream_device_runs,
    stream_device_state,
)
from hearthwatt.streaming.homes import stream_energy_by_home, stream_sliding_voltage
from hearthwatt.streaming.sites import stream_site_extremes
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.statements import JOBS_WITH_SQL
from tests.support.tables import parse_utc, to_epoch_ms, readings, records, write_tables

STREAMING_JOBS = [
    job for job in JOBS_WITH_SQL if job.__module__.startswith("hearthwatt.streaming")
]
READING = {"hogar": "H", "id_disp": "D", "E": 1.0, "tm": 5}


def run_with_injected_failure(monkeypatch, run, *, after_publishing):
    """Run a stream, and stop it just before or after its next batch is published."""
    publish = Transaction.publish

    def failing(tx):
        in_batch = (
            tx.spark.sparkContext.getLocalProperty("streaming.sql.batchId") is not None
        )
        if after_publishing or not in_batch:
            publish(tx)
        if in_batch:
            raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Transaction, "publish", failing)
        run()


@pytest.mark.parametrize(
    "job",
    [
        stream_anomaly_confirmation,
        stream_dedup,
        stream_device_runs,
        stream_device_state,
        stream_energy_by_home,
        stream_sliding_voltage,
    ],
    ids=lambda job: job.__name__,
)
def test_one_new_reading_writes_a_few_rows(spark, tmp_path, target, job):
    def rows_in_files():
        return sum(
            pq.read_metadata(file).num_rows for file in Path(target).rglob("*.parquet")
        )

    homes = [f"H{number}" for number in range(200)]
    report = {"anomaly_type": "voltage_drop", "detected_at": parse_utc("2024-02-01")}
    fleet = {
        READINGS: readings(*({"hogar": home} for home in homes)),
        ANOMALY_LOG: [
            {"anomaly_id": number, "home_id": home, **report}
            for number, home in enumerate(homes)
        ],
        GENERATORS: [],
        BATTERIES: [],
    }
    job(spark, write_tables(tmp_path / "source", fleet), target)
    before = rows_in_files()
    new = readings(
        {"hogar": "H7", "tm": to_epoch_ms("2024-02-01 00:30"), "v": 200.0}, start=900
    )
    job(spark, write_tables(tmp_path / "source", {READINGS: new}), target)
    assert 1 <= rows_in_files() - before <= 4


def test_a_trigger_behind_a_raised_alert_is_set_aside(spark, tmp_path, target):
    def alerts_after(*hours):
        sags = (
            {
                "reading_id": hour,
                "v": 200.0,
                "received_at": parse_utc(f"2024-02-01 {hour:02}"),
            }
            for hour in hours
        )
        rows = readings(*sags)
        source = write_tables(tmp_path / "source", {READINGS: rows})
        return [
            hour
            for (hour,) in to_sorted_rows(
                stream_alert_throttle(spark, source, target).select("reading_id")
            )
        ]

    assert alerts_after(20) == [20]
    assert alerts_after(1, 3, 15, 20, 23) == [1, 20]
    late = Warehouse(spark, target).read(LATE_TRIGGERS)
    assert to_sorted_rows(late.select("reading_id", "reason")) == [
        (15, "behind_raised_alert")
    ]


def test_revising_an_absurd_energy_leaves_no_trace_in_the_total(
    spark, tmp_path, target
):
    write_tables(tmp_path / "source", {GENERATORS: [], BATTERIES: []})
    for start, changes in (
        (1, [{"e": 1e25}, {"tm": to_epoch_ms("2024-02-02"), "e": 0.1}]),
        (7, [{"e": 200.0}]),
        (5, [{}]),
    ):
        source = write_tables(
            tmp_path / "source", {READINGS: readings(*changes, start=start)}
        )
        totals = stream_energy_by_home(spark, source, target)
    assert_rows_equal(
        to_sorted_rows(totals.select("points", "consumption_kwh", "generation_kwh")),
        [(2, 0.2001, 0.0)],
    )


def test_a_site_hour_takes_records_however_late(spark, tmp_path, target):
    def lowest_voltages(second, volts):
        delivery = records({**READING, "V": volts}, start=second)
        source = write_tables(tmp_path / "source", {TOPIC_RECORDS: delivery})
        hours = stream_site_extremes(spark, source, target)
        return [
            volts
            for _, volts in to_sorted_rows(hours.select("hour_start", "min_voltage"))
        ]

    assert lowest_voltages(7_200, 230) == [230]
    assert lowest_voltages(0, 220) == [220, 230]
    assert lowest_voltages(400 * 86_400, 240) == [220, 230, 240]
    assert lowest_voltages(1, 100) == [100, 230, 240]
    assert lowest_voltages(7_201, 200) == [100, 200, 240]


def test_runs_grow_across_midnight_on_days_that_lie_far_apart(spark, tmp_path, target):
    midnights = [
        to_epoch_ms(f"{year}-03-01") for year in (*range(1970, 2030, 5), 2100, 9000)
    ]
    for delivery, offset in enumerate((-1, 600_000, -1_200_000)):
        rows = readings(
            *({"tm": midnight + offset} for midnight in midnights), start=100 * delivery
        )
        runs = stream_device_runs(
            spark, write_tables(tmp_path / "source", {READINGS: rows}), target
        )
    expected = [(midnight - 1_200_000, midnight + 600_000, 3) for midnight in midnights]
    assert to_sorted_rows(runs.select("start_tm", "end_tm", "points")) == expected


def test_late_readings_join_and_revise_runs_that_last_for_weeks(
    spark, tmp_path, target
):
    times = [to_epoch_ms("2024-01-01") + n * 1_800_000 for n in range(1_000)]
    rows = readings(
        *(
            {"tm": time, "pmax": 900.0 if n == 3 else 250.0}
            for n, time in enumerate(times)
        )
    )
    bridge = rows.pop(480)
    revision = readings({"tm": times[3], "e": 1_100.0}, start=5_000)

    def runs_after(delivery):
        source = write_tables(tmp_path / "source", {READINGS: delivery})
        return to_sorted_rows(
            stream_device_runs(spark, source, target).drop("hogar", "id_disp")
        )

    assert len(runs_after(rows)) == 2
    assert_rows_equal(
        runs_after([bridge]), [(times[0], times[-1], 1_000, 100.0, 900.0)]
    )
    assert_rows_equal(
        runs_after(revision), [(times[0], times[-1], 1_000, 101.0, 250.0)]
    )
