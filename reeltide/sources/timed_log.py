"""An append-only table that tracks the time range of each load, so reads can prune most loads."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reeltide.functions.times import local_time_literal
from reeltide.sources.store import Load, LoadLog

_EMPTY_LOAD_TIME = datetime(1970, 1, 1)


class TimeRange(NamedTuple):
    """A time range with inclusive bounds."""

    start: datetime
    end: datetime


class TimeRangeLoadLog:
    """A ``LoadLog`` whose load ids are suffixed with the min and max of a timestamp column."""

    def __init__(self, spark: SparkSession, path: str, time_column: str) -> None:
        self.log = LoadLog(spark, path)
        self._column = time_column

    def span_of(self, df: DataFrame) -> TimeRange:
        """Return the time range covered by ``df``."""
        bounds = df.select(F.min(self._column), F.max(self._column)).first()
        return TimeRange(*(bound or _EMPTY_LOAD_TIME for bound in bounds))

    def append(self, load_id: str, df: DataFrame, time_range: TimeRange) -> None:
        """Append a load unless it is already stored. All rows must fall within ``time_range``."""
        self.log.append("~".join([load_id, *map(datetime.isoformat, time_range)]), df)

    def during(self, time_range: TimeRange) -> DataFrame | None:
        """Return the stored rows within ``time_range``, or None if no load overlaps it."""

        def overlaps(load: Load) -> bool:
            start, end = map(datetime.fromisoformat, load.id.split("~")[-2:])
            return start <= time_range.end and time_range.start <= end

        loads = list(filter(overlaps, self.log.loads()))
        in_range = col(self._column).between(
            *(local_time_literal(bound.isoformat()) for bound in time_range)
        )
        return self.log.read(loads).filter(in_range) if loads else None
