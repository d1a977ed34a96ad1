"""Tests that jobs succeed and keep their output schema on empty or minimal input."""

import pytest

from hearthwatt.jobs import get_all_jobs
from hearthwatt.model import DEVICES, GENERATORS, READINGS
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_results_equal, run_sql
from tests.support.statements import get_reference_sql
from tests.support.tables import to_epoch_ms, readings, write_tables

JOBS = list(get_all_jobs().values())
ML_JOBS = [job for job in JOBS if job.__module__.startswith("hearthwatt.learning")]


@pytest.fixture(scope="module")
def no_rows():
    return dict.fromkeys(generate_edge_case_tables(seed=1), ())


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables(spark, tmp_path, no_rows, job):
    source = write_tables(tmp_path, no_rows)
    if sql := get_reference_sql(job):
        assert_results_equal(job(spark, source), run_sql(source, sql))
    else:
        assert job(spark, source).isEmpty()


@pytest.mark.parametrize("job", ML_JOBS, ids=lambda job: job.__name__)
def test_ml_jobs_handle_single_device_with_constant_readings(
    spark, tmp_path, no_rows, job
):
    times = [to_epoch_ms("2024-01-01") + day * 86_400_000 for day in range(30)]
    tables = {
        READINGS: readings(
            *(
                {"id_disp": device_id, "tm": time}
                for device_id in "DG"
                for time in times
            )
        ),
        DEVICES: [
            {
                "device_id": "D",
                "home_id": "H",
                "device_type": "nevera",
                "max_power": 1.0,
            }
        ],
        GENERATORS: [{"generator_id": "G", "home_id": "H", "max_power": 1.0}],
    }
    result_pdf = job(spark, write_tables(tmp_path, no_rows | tables)).toPandas()
    assert len(result_pdf) and result_pdf.notna().all(axis=None)
