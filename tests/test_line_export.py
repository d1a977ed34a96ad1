import math
import re
from itertools import groupby
from pathlib import Path

import pytest

from hearthwatt.model import READINGS
from hearthwatt.plans.points import points_line_export
from hearthwatt.plans.points_sql import POINTS
from hearthwatt.sources import scratch
from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.support.plans import shuffles_of, written_frames
from tests.support.tables import readings, write_tables


def expected_fields(e, pmax, v, i):
    energy, power = e or 0.0, (v or 0.0) * (i or 0.0)
    kwh = energy / 1000
    float_fields = {
        "energy_wh": energy,
        "energy_kwh": kwh,
        "energy_abs_kwh": abs(kwh),
        "Pmax": pmax or 0.0,
    }
    float_fields |= {
        "voltage": v or 0.0,
        "current": i or 0.0,
        "power_calc": power,
        "abs_power": abs(power),
    }
    flags = {
        "has_measurements": v is not None and i is not None,
        "low_voltage_flag": v is not None and v < 210,
        "high_power_flag": not abs(power) <= 3000,
    }
    finite_fields = {
        name: value for name, value in float_fields.items() if math.isfinite(value)
    }
    return finite_fields | {name: f"{flag:d}i" for name, flag in flags.items()}


def expected_series_key(**tags):
    control_escapes = {"\n": "n", "\r": "r", "\t": "t"}
    escape_pattern = re.compile("[,= \n\r\t]")
    escaped_tags = {
        name: escape_pattern.sub(lambda m: "\\" + control_escapes.get(m[0], m[0]), tag)
        for name, tag in tags.items()
    }
    return ",".join(
        [
            "electricidad",
            *(f"{name}={tag}" for name, tag in escaped_tags.items() if tag),
        ]
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_points_round_trip_through_line_protocol(spark, request, target, tables):
    source = request.getfixturevalue(tables)
    exported_rows = to_sorted_rows(points_line_export(spark, source, target))
    points_sql = f"WITH {POINTS} SELECT reading_id, hogar, id_disp, tipo_disp, tm, e, pmax, v, i FROM points"
    points = to_sorted_rows(run_sql(source, points_sql))
    for (*columns, line), (reading_id, hogar, id_disp, tipo_disp, tm, *measures) in zip(
        exported_rows, points, strict=True
    ):
        series_key, field_set, timestamp = line.rsplit(" ", 2)
        raw_fields = dict(re.findall("([^,]+)=([^,]+)", field_set))
        fields = {
            name: text if text.endswith("i") else float(text)
            for name, text in raw_fields.items()
        }
        assert series_key == expected_series_key(
            hogar=hogar, id_disp=id_disp, tipo_disp=tipo_disp
        )
        assert fields == expected_fields(*measures)
        assert columns == [
            reading_id,
            series_key,
            tm,
            len(fields),
        ] and timestamp == str(tm)

    written_lines = [
        line
        for part_file in Path(target).glob("*/part-*")
        for line in part_file.read_text("utf-8").splitlines()
    ]
    assert sorted(written_lines) == sorted(line for *_, line in exported_rows)


def test_single_reading_exports_exact_line(spark, tmp_path):
    reading = {
        "hogar": "a b,c=d",
        "tipo_disp": "",
        "id_disp": "x\ny",
        "pmax": math.nan,
        "tm": 17,
    }
    source = write_tables(tmp_path, {READINGS: readings(reading)})
    ((line,),) = to_sorted_rows(points_line_export(spark, source).select("line"))
    assert line == (
        r"electricidad,hogar=a\ b\,c\=d,id_disp=x\ny energy_wh=100.0,energy_kwh=0.1,power_calc=230.0,voltage=230.0,"
        "current=1.0,abs_power=230.0,energy_abs_kwh=0.1,has_measurements=1i,low_voltage_flag=0i,high_power_flag=0i 17"
    )


def test_lines_are_grouped_by_series_without_shuffle_or_catalog_entry(spark, tmp_path):
    input_rows = [
        {"id_disp": f"D{device}", "tm": tm}
        for tm in (3, 1, 2, 1)
        for device in range(40)
    ]
    source = write_tables(tmp_path, {READINGS: readings(*input_rows)})
    tables_before = spark.sql("SHOW TABLES").collect()
    with written_frames(spark) as written_dfs:
        exported_df = points_line_export(spark, source)
    assert [shuffles_of(df) for df in (*written_dfs, exported_df)] == [[], [], []]
    by_series = groupby(exported_df.collect(), lambda row: row.series_key)
    assert [[row.tm for row in rows] for _, rows in by_series] == [[1, 2, 3]] * 40
    assert spark.sql("SHOW TABLES").collect() == tables_before


def test_high_bucket_count_writes_one_file_per_bucket_with_same_output(
    spark, awkward, monkeypatch
):
    expected_df = points_line_export(spark, awkward)
    monkeypatch.setattr(scratch, "MAX_DIRECT_BUCKETS", 0)
    assert_results_equal(points_line_export(spark, awkward), expected_df)
    bucketed_df = scratch.materialize_bucketed_table(
        spark.range(10_000, numPartitions=5), ["id"]
    )
    assert len(bucketed_df.inputFiles()) == spark.sparkContext.defaultParallelism
