import pyarrow as pa
from pyspark.sql import functions as F

from hearthwatt.llm.arrays import BATCH_BYTES
from hearthwatt.llm.workspace import settled

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_step_limits_arrow_batch_size_and_restores_config(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    texts_df = spark.range(3_000, numPartitions=1).select(
        F.repeat(F.lit("x"), 10_000).alias("text")
    )
    row_count, max_batch_bytes = (
        settled(texts_df.mapInArrow(measure_batches, "rows long, bytes long"))
        .agg(F.sum("rows"), F.max("bytes"))
        .first()
    )
    assert row_count == 3_000 and max_batch_bytes <= 2 * BATCH_BYTES
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_limit
