"""Streaming file source with exactly-once processing of each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reeltide.schemas import TABLES, to_ddl
from reeltide.sources.scratch import short_lived_scratch


@dataclass(frozen=True)
class ParquetFileSource:
    """A streaming source over a directory of incoming Parquet files.

    With a trigger ``interval`` such as ``"5 minutes"``, the job keeps polling the directory.
    Without one, it processes all new files and stops.
    """

    folder: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the directory as a stream, using a standard table's schema."""
        reader = spark.readStream.schema(to_ddl(TABLES[table_name]))
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def run(
        self,
        stream: DataFrame,
        store: str,
        batch_handler: Callable[[str, DataFrame], None],
    ) -> None:
        """Run the stream, calling ``batch_handler`` with each micro-batch's load id and rows.

        On restart, Spark replays the unfinished batch with the same id, and tables that already
        contain that load skip it. The checkpoint is stored with those tables and must stay there.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch():
                batch_handler(f"batch-{batch_id}", batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{store}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
