"""Job that plans which pages the crawler should fetch next."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, desc, substring_index

from reeltide.crawl.planning import find_links_to_fetch
from reeltide.functions.links import extract_origin
from reeltide.plans.result import JobResult, count_by, finish_job
from reeltide.sources.deliveries import CsvSettings
from reeltide.sources.inputs import read_catalog
from reeltide.sources.outputs import require_no_path_overlap, write_table
from reeltide.sources.tables import read_with_schema

_MAX_REPORTED_COUNTS = 100


def plan_crawl(
    spark: SparkSession,
    *,
    catalog: str,
    snapshots: str,
    output: str,
    csv: CsvSettings = CsvSettings(),
) -> JobResult:
    """List the film pages that are missing, failed, unexpanded or were fetched too early.

    Overwrites the ``links`` table and the ``hosts`` table, which counts links per host and reason.
    The report includes the top 100 counts.
    """
    for table in ("links", "hosts"):
        require_no_path_overlap(spark, f"{output}/{table}", catalog, snapshots)
    catalog_df = read_catalog(spark, catalog, csv)
    to_fetch_df = find_links_to_fetch(
        catalog_df, read_with_schema(spark, snapshots, "page_snapshots")
    )
    links_df = write_table(to_fetch_df, f"{output}/links").rows

    host = substring_index(extract_origin(col("link")), "://", -1).alias("host")
    counts_df = links_df.groupBy(host, "reason").agg(count("*").alias("links"))
    hosts_df = write_table(counts_df, f"{output}/hosts").rows.orderBy(
        desc("links"), "host", "reason"
    )
    top_counts = [row.asDict() for row in hosts_df.take(_MAX_REPORTED_COUNTS)]
    return finish_job(
        "plan-crawl", links_df, links=count_by(links_df, "reason"), hosts=top_counts
    )
