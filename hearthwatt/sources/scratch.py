"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.operators.skew import estimate_size_bytes

# Target Parquet size per bucket: roughly what one task can group and sort in memory.
BUCKET_BYTES = 12 * 2**20
# Each task writes one file per bucket. Above this bucket count, repartition first to limit the number of files.
MAX_DIRECT_BUCKETS = 512


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="hearthwatt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that downstream steps can reuse the result."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, a table has accurate size statistics. Iterative algorithms need them: a checkpoint's
    inherited size estimate is squared by every self-join, until computing it takes longer than the join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed_table(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like :func:`materialize_table`, but bucketed so that grouping by ``key`` or a superset avoids a shuffle.

    Sorted columnar data is much smaller than shuffled rows, and can be reused across aggregations.
    """
    spark = rows.sparkSession
    target_buckets = max(
        math.ceil(estimate_size_bytes(rows) / BUCKET_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    num_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    if num_buckets > MAX_DIRECT_BUCKETS:
        rows = rows.repartition(num_buckets, *key)
    table_name = f"stage_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(num_buckets, *key).sortBy(*key)
    writer.saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark, "stage"), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        # Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
        spark.sql(f"DROP TABLE {table_name}")
