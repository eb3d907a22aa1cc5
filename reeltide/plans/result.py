"""Job result type and reporting helpers."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

_LOG = logging.getLogger("reeltide")


class JobResult(NamedTuple):
    """A job's main output DataFrame and its run metrics."""

    rows: DataFrame
    report: dict


def finish_job(job_name: str, df: DataFrame, **report: object) -> JobResult:
    """Log the job's report and return it with the output DataFrame."""
    _LOG.info("%s finished: %s", job_name, report)
    return JobResult(df, report)


def count_by(df: DataFrame, column: str) -> dict[str, int]:
    """Count rows per value of a low-cardinality column, such as a reason code."""
    return dict(sorted(df.groupBy(column).count().collect()))
