"""Materialize intermediate tables in the cluster's shared scratch directory and free disk space early."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from hearthwatt.llm.arrays import BATCH_BYTES
from hearthwatt.sources.scratch import new_scratch_path

_STEP_SETTINGS = {
    # Otherwise Spark keeps shuffle files until the next garbage collection, and they accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is copied several times off-heap, so cap it at just under two Python-side chunks.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(
        2 * BATCH_BYTES - BATCH_BYTES // 8
    ),
}


def settled(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as a table that survives executor loss, and free its shuffle files."""
    return _write_and_reread(rows, new_scratch_path(rows.sparkSession, "corpus"))


def collect_rows(rows: DataFrame) -> list[Row]:
    """Collect a small aggregated result to the driver, with the same Arrow batch limit as :func:`settled`."""
    with _override_step_conf(rows.sparkSession):
        return rows.collect()


class Workspace:
    """Context manager that deletes its tables on exit. Use :func:`settled` for tables that must outlive it."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        for folder in self._made:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )

    def settled(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like :func:`settled`, in a new directory that is deleted on exit."""
        self._made.append(new_scratch_path(self._spark, "corpus"))
        return _write_and_reread(rows, self._made[-1])


def _write_and_reread(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with _override_step_conf(spark):
        rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def _override_step_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
