from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def written_frames(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame whose ``write`` property is accessed inside the ``with`` block."""
    df_class, written_dfs = type(spark.range(0)), []
    original_getter = df_class.write.fget

    def capture_write(rows):
        written_dfs.append(rows)
        return original_getter(rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(capture_write))
        yield written_dfs


def shuffles_of(rows: DataFrame) -> list[str]:
    """Return the partitioning type of each shuffle in the physical plan, last shuffle first."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain()
    return re.findall(r"\bExchange (\w+?)partitioning", plan.getvalue())
