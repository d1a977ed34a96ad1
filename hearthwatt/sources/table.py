"""Table definitions: schema, primary key and time partitioning."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampType

from hearthwatt.functions.clock import (
    Interval,
    utc_epoch_day,
    epoch_day,
    coalesce_intervals,
)

# Partition days are clamped to this range, which bounds the number of partitions.
MIN_PARTITION_DAY = -1
MAX_PARTITION_DAY = epoch_day(date(2100, 1, 1))

# A version column populated by the warehouse to give each key last-write-wins semantics.
REVISION = "revision"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        key: the primary key columns.
        serial: an integer id column that the warehouse generates for new rows without an id.
        serials_above: generated ids start above this value, reserving lower ones for explicitly supplied ids.
        time: a date, timestamp or epoch-millisecond column, determined by the key. The warehouse partitions
            rows by its UTC day, and reads only the days affected by a change.
        days_per_folder: the number of days per partition folder.
        version: if set, a key may be written many times and the highest version wins.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    serial: str | None = None
    serials_above: int = 0
    time: str | None = None
    days_per_folder: int = 7
    version: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from ``ddl``."""
        return StructType.fromDDL(self.ddl)

    @property
    def id_column(self) -> str:
        """The name of the first column, which other tables and reports use to reference a row."""
        return self.ddl.split()[0]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns from ``df`` and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
                for f in self.schema
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        null_columns = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`" for f in self.schema
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")

    def filed_day(self) -> Column:
        """Return a row's partition day: its epoch day, clamped to the supported range."""
        time_type = self.schema[self.time].dataType
        if isinstance(time_type, DateType):
            day = F.unix_date(self.time)
        else:
            day = utc_epoch_day(
                F.unix_millis(self.time)
                if isinstance(time_type, TimestampType)
                else self.time
            )
        return F.least(
            F.greatest(day, F.lit(MIN_PARTITION_DAY)), F.lit(MAX_PARTITION_DAY)
        ).cast("int")

    def days_of(self, df: DataFrame) -> set[int] | None:
        """Collect the distinct partition days in ``df`` (under 48,000), or return None without a time column."""
        if self.time is None:
            return None
        return {day for (day,) in df.select(self.filed_day()).distinct().collect()}

    def spans_of(self, df: DataFrame) -> dict[int, Interval]:
        """Return the min and max time, as numbers, for each partition day in ``df``."""
        numeric_time = self._time_conversions()[0](F.col(self.time))
        daily_bounds = (
            df.groupBy(self.filed_day())
            .agg(F.min(numeric_time), F.max(numeric_time))
            .collect()
        )
        return {day: (start, end) for day, start, end in daily_bounds}

    def is_near(self, intervals: Iterable[Interval]) -> Column:
        """Build a predicate for Parquet data skipping that matches nulls and at least all times in ``intervals``."""
        time_col = F.col(self.time)
        to_time = self._time_conversions()[1]
        predicate = time_col.isNull()
        for start, end in coalesce_intervals(
            interval for interval in intervals if None not in interval
        ):
            predicate |= time_col.between(to_time(F.lit(start)), to_time(F.lit(end)))
        return predicate

    def _time_conversions(
        self,
    ) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
        """Return the functions that convert the time column to a number and back."""
        converters_by_type = {
            DateType(): (F.unix_date, F.date_from_unix_date),
            TimestampType(): (F.unix_micros, F.timestamp_micros),
        }
        return converters_by_type.get(
            self.schema[self.time].dataType, (F.positive, F.positive)
        )
