"""Size estimates for choosing join, partitioning and skew-handling strategies."""

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.reeltide.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000
_STORED_BYTES_PER_ROW = 32
_MIN_BYTES_PER_TASK = 100_000
_ROW_EXPANDING_PLAN_PATTERNS = ("GENERATE", "JOIN", "PYTHON_UDF")


def rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit above which a key is considered hot and is split."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of the plan's inputs. Unknown sizes are treated as very large.

    Uses Spark's cached file listings, so it doesn't trigger a job.
    """
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(inputs.apply(i).computeStats().sizeInBytes()) for i in range(inputs.size())
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input is small enough that no key can overload a task."""
    return _estimate_task_load(rows) <= 1


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are known to be within ``spark.sql.autoBroadcastJoinThreshold``.

    Their input's size bounds them only if no step on the way can multiply rows.
    """
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_input_bytes(
        rows
    ) <= conf.autoBroadcastJoinThreshold() and not _may_expand_rows(rows)


def is_file_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a plain file scan, which gains nothing from materialization."""
    return rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"


def choose_task_count(rows: DataFrame, max_tasks: int) -> int:
    """Choose a task count, up to ``max_tasks``, at which each task's work justifies its overhead."""
    return min(max_tasks, estimate_input_bytes(rows) // _MIN_BYTES_PER_TASK + 1)


def estimate_scan_tasks(rows: DataFrame) -> int:
    """Estimate the scan's task count, using the shuffle partition count if the size is unknown."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    input_bytes = estimate_input_bytes(rows)
    if input_bytes >= conf.defaultSizeInBytes():
        return conf.numShufflePartitions()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(input_bytes // conf.filesMaxPartitionBytes() + 1, cores)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A small file is read by a single task. Larger inputs already use all cores and aren't shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = choose_task_count(rows, cores)
    return (
        rows.repartition(tasks)
        if tasks > 1 and _estimate_task_load(rows) <= cores / 2
        else rows
    )


def _may_expand_rows(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().analyzed()
    patterns = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return any(
        plan.containsPattern(getattr(patterns, name)())
        for name in _ROW_EXPANDING_PLAN_PATTERNS
    )


def _estimate_task_load(rows: DataFrame) -> float:
    return estimate_input_bytes(rows) / (
        rows_per_task(rows.sparkSession) * _STORED_BYTES_PER_ROW
    )
