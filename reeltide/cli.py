"""Command-line interface: ``python -m reeltide JOB --option VALUE ...``.

Each job's options and help text come from its function's keyword-only parameters and docstring.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltide.named_queries import named_queries
from reeltide.plans import crawling, end_to_end, ingest, learning, stages, upkeep
from reeltide.plans.result import JobResult, finish_job
from reeltide.session import build_session
from reeltide.sources.deliveries import CsvSettings
from reeltide.sources.outputs import require_no_path_overlap, write_table
from reeltide.sources.tables import table_paths
from reeltide.streaming import pages, reviews
from reeltide.streaming.feed import ParquetFileSource


def run_query(
    spark: SparkSession,
    *,
    name: str,
    data_dir: str,
    output: str,
    store: str | None = None,
    crawl_time: str | None = None,
) -> JobResult:
    """Store the result of a named query.

    ``store`` and ``crawl_time`` are passed on to the queries that take them.
    """
    require_no_path_overlap(spark, output, *table_paths(data_dir))
    query = named_queries()[name]
    kwargs = {
        key: value
        for key, value in [("store", store), ("crawl_time", crawl_time)]
        if value
    }
    if unsupported := kwargs.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{name} doesn't take {sorted(unsupported)}")
    result_df = query(spark, data_dir, **kwargs)
    write_result = write_table(result_df, output)
    return finish_job(name, write_result.rows, written=write_result.size)


JOBS: dict[str, Callable[..., JobResult | DataFrame]] = {
    "collect": stages.collect,
    "label": stages.label,
    "summarise": stages.summarise,
    "pages-to-features": end_to_end.pages_to_features,
    "exports-to-features": end_to_end.exports_to_features,
    "ingest-catalogs": ingest.ingest_catalogs,
    "ingest-reviews": ingest.ingest_reviews,
    "audit-deliveries": ingest.audit_deliveries,
    "plan-crawl": crawling.plan_crawl,
    "validate": ingest.validate,
    "export": stages.export,
    "upsert-pages": upkeep.upsert_pages,
    "upsert-reviews": upkeep.upsert_reviews,
    "replace-batches": upkeep.replace_batches,
    "merge-crawls": upkeep.merge_crawls,
    "refresh-features": upkeep.refresh_features,
    "merge-catalog": upkeep.merge_catalog,
    "relabel": upkeep.relabel,
    "stream-labels": reviews.label_stream,
    "stream-features": reviews.feature_stream,
    "stream-daily-sentiment": reviews.daily_sentiment_stream,
    "stream-waves": reviews.wave_stream,
    "stream-page-reviews": pages.page_review_stream,
    "stream-fetch-health": pages.fetch_health_stream,
    "stream-fetch-delays": pages.fetch_delay_stream,
    "train": learning.train,
    "predict": learning.predict,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report as JSON."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    spark = build_session()
    if "loads" in options:
        options["loads"] = upkeep.read_loads(spark, options["loads"])
    if "feed" in options:
        trigger_options = options.pop("files_per_batch"), options.pop("interval")
        options["feed"] = ParquetFileSource(options["feed"], *trigger_options)
    if "encodings" in options:
        options["csv"] = CsvSettings(
            options.pop("encodings"), options.pop("missing_values")
        )
    result = job(spark, **options)
    if isinstance(result, JobResult):
        print(json.dumps(result.report, ensure_ascii=False))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="reeltide", description="Film review analytics on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "'")
        command = commands.add_parser(name, help=doc.splitlines()[0], description=doc)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_job_argument(command, parameter)
    return parser


def _add_job_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "loads":
        command.add_argument(
            flag, required=True, nargs="+", help="Parquet locations, one per load"
        )
    elif parameter.name == "name":
        names = sorted(named_queries())
        command.add_argument(
            flag, required=True, choices=names, metavar="NAME", help="%(choices)s"
        )
    elif parameter.name == "feed":
        command.add_argument(
            flag, required=True, help="folder into which Parquet files arrive"
        )
        command.add_argument(
            "--files-per-batch", type=int, default=ParquetFileSource.files_per_batch
        )
        command.add_argument(
            "--interval", help="keep watching at this pace, e.g. '5 minutes'"
        )
    elif parameter.name == "csv":
        command.add_argument(
            "--encodings", nargs="+", help="what to try after UTF-8, in order"
        )
        null_values = parameter.default.missing_values
        command.add_argument(
            "--missing-values", nargs="*", default=null_values, help="read as null"
        )
    elif parameter.annotation is bool:
        command.add_argument(flag, action="store_true")
    else:
        required = parameter.default is parameter.empty
        arg_type = parameter.annotation if parameter.annotation in (int, float) else str
        command.add_argument(
            flag, type=arg_type, required=required, default=parameter.default
        )
