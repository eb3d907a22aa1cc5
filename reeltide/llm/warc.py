"""Read and write web pages as sharded WARC archives.

The same pages always produce byte-identical files, regardless of input partitioning. Shards are
``page_id`` ranges with boundaries from a hash-based sample, records are sorted within each shard,
and ids, digests and headers are derived from the content. Each file is written to a temporary path
and renamed when complete, so retried and speculative tasks are idempotent. The manifest is written
last, followed by a commit marker that points to it. Readers see only the files in the manifest.

Executors access the folder through ``pyarrow.fs``, so it may be a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sha1,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltide.llm import warc_records as records
from reeltide.llm.frames import pack_rows, row_text
from reeltide.operators.joins import lookup_join
from reeltide.operators.thinning import split_by_bloom_filter
from reeltide.sources.filesystem import qualify_path, read_text_file, write_text_atomic
from reeltide.sources.scratch import materialize

_COMMIT_MARKER = "COMMITTED"
_MANIFEST_SCHEMA = "file string, shard int, records bigint, bytes bigint, sha256 string"
_PAGES_SCHEMA = (
    "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint, html string, file string"
)
_MAX_SHARDS = 20_000
_SAMPLES_PER_SHARD = 32
_HEADER_BYTES = 500
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, deduplication and timestamp settings for an archive.

    Each task writes about ``shard_bytes`` of uncompressed records, or more if that would require
    over 20,000 shards. Files roll over before exceeding ``file_bytes`` compressed, unless a single
    record is larger. Payloads of at least ``least_revisit_bytes`` are deduplicated. Every record
    uses the fixed ``date``, since wall-clock time would make the output nondeterministic.
    """

    shard_bytes: int = 2**24
    file_bytes: int = 10**9
    least_revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Among duplicate payloads, the row with the largest ``page_id`` becomes the response record and
    the rest become revisit records. Null ids sort lowest, and ties are broken by the largest URL,
    then by the first duplicate row. Null HTML is written as an empty payload, and long pages are
    not truncated. Other columns are ignored. Empty input gives an empty manifest. A committed
    archive is never overwritten.
    """
    spark = pages.sparkSession
    if read_text_file(spark, f"{folder}/{_COMMIT_MARKER}"):
        raise FileExistsError(f"{folder} already holds an archive")
    uri = qualify_path(spark, folder)
    manifest_schema = _arrow_schema(_MANIFEST_SCHEMA)
    captures = _build_captures(pages)
    index = materialize(captures.drop("payload"))
    boundaries = _compute_shard_boundaries(index, layout.shard_bytes)
    bucketizer = Bucketizer(splits=boundaries, inputCol="position", outputCol="shard")
    sharded = bucketizer.transform(
        _deduplicate_payloads(captures, index, layout.least_revisit_bytes)
    )
    ordered = (
        sharded.withColumn("shard", col("shard").cast("int"))
        .repartitionById(len(boundaries) - 2, "shard")
        .sortWithinPartitions("position", "page_id", "url", "payload_key")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_shard(
                uri, shard, _encode_records(shard_rows, layout.date), layout
            )
            yield pa.RecordBatch.from_pylist(list(entries), manifest_schema)

    manifest_name = f"manifest-{uuid4().hex}"
    ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.json(
        f"{folder}/{manifest_name}"
    )
    write_text_atomic(spark, f"{folder}/{_COMMIT_MARKER}", manifest_name)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest: each file's shard, record count, size and SHA-256."""
    if not (manifest_name := read_text_file(spark, f"{folder}/{_COMMIT_MARKER}")):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/{manifest_name}")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as one row per page, with the ``warc_records.Page`` fields plus ``file``.

    Each task streams whole files, and fails on a corrupt record or on a record count that does not
    match the manifest.
    """
    uri = qualify_path(spark, folder)
    schema = _arrow_schema(_PAGES_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for rows in _read_file(uri, entry["file"], entry["records"]):
                yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = read_manifest(spark, folder)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _PAGES_SCHEMA
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a value in [0, 1)."""
    return pmod(xxhash64(*columns), lit(2**52)) / 2**52


def _build_captures(pages: DataFrame) -> DataFrame:
    payload = row_text("html").cast("binary")
    page_id = col("row.page_id").cast("bigint")
    return pack_rows(pages).select(
        page_id.alias("page_id"),
        col("row.url").cast("string").alias("url"),
        payload.alias("payload"),
        octet_length(payload).cast("bigint").alias("payload_bytes"),
        # WARC digests use SHA-1, which is open to collision attacks, so deduplicate on SHA-256.
        unhex(sha2(payload, 256)).alias("payload_key"),
        # Salt with the URL hash so rows that share an id can be split across shards.
        (coalesce(page_id, lit(-1)) + _hash_fraction("row.url")).alias("position"),
    )


def _compute_shard_boundaries(index: DataFrame, shard_bytes: int) -> list[float]:
    """Compute ``position`` boundaries for shards of similar byte size, from a bounded sample.

    Spark's built-in range partitioning samples differently on every run. The last range is always
    empty.
    """
    record_bytes = col("payload_bytes") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 1
    n_shards = min(math.ceil(total_bytes / shard_bytes), _MAX_SHARDS)
    is_sampled = _hash_fraction("position") < record_bytes * (
        n_shards * _SAMPLES_PER_SHARD / total_bytes
    )
    sample = sorted(
        index.where(is_sampled).select("position").distinct().toArrow()[0].to_pylist()
    )
    split_points = {
        sample[len(sample) * n // n_shards] for n in range(1, n_shards) if sample
    }
    return [-math.inf, *sorted(split_points), 2.0**64, math.inf]


def _deduplicate_payloads(
    captures: DataFrame, index: DataFrame, min_bytes: int
) -> DataFrame:
    """Add the ``original`` of each duplicate payload, and null out the payload of its revisits."""
    capture_key = struct("page_id", "url")
    groups = index.where(col("payload_bytes") >= min_bytes).groupBy("payload_key")
    originals = groups.agg(
        F.max(capture_key).alias("original"), F.count("*").alias("copies")
    )
    originals = materialize(originals.where("copies > 1").drop("copies"))
    candidates, unmatched = split_by_bloom_filter(captures, originals, ["payload_key"])
    joined = lookup_join(candidates, originals, ["payload_key"], "left")
    needs_payload = col("original").isNull() | (col("original") == capture_key)
    return joined.unionByName(unmatched, allowMissingColumns=True).withColumns(
        {
            "payload_digest": sha1("payload"),
            "payload": when(needs_payload, col("payload")),
        }
    )


def _encode_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    for key, duplicates in groupby(
        rows, itemgetter("page_id", "url", "payload_digest")
    ):
        for occurrence, row in enumerate(duplicates):
            capture = records.Capture(*key, occurrence)
            original = (
                capture._replace(**row["original"], repeat=0)
                if row["original"]
                else capture
            )
            if capture == original:
                yield records.build_response_record(capture, date, row["payload"])
            else:
                yield records.build_revisit_record(
                    capture, date, row["payload_bytes"], original
                )


def _write_shard(
    uri: str, shard: int, encoded: Iterator[bytes], layout: ArchiveLayout
) -> Iterator[dict]:
    """Write a shard's records, rolling over files by size, and yield a manifest row per file."""
    filesystem, folder = _resolve_filesystem(uri)
    filesystem.create_dir(folder)
    file_numbers = count()
    record = next(encoded, None)
    while record:
        name = f"pages-{shard:05d}-{next(file_numbers):05d}.warc.gz"
        temp_path = f"{folder}/.{name}.{uuid4().hex}"
        warcinfo = records.build_warcinfo_record(name, layout.date)
        digest = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        n_records = 0
        with filesystem.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
            stream.write(warcinfo)
            while record and (not n_records or size + len(record) <= layout.file_bytes):
                stream.write(record)
                digest.update(record)
                size, n_records, record = (
                    size + len(record),
                    n_records + 1,
                    next(encoded, None),
                )
        filesystem.move(temp_path, f"{folder}/{name}")
        yield dict(
            file=name,
            shard=shard,
            records=n_records,
            bytes=size,
            sha256=digest.hexdigest(),
        )


def _read_file(uri: str, name: str, expected_count: int) -> Iterator[list[dict]]:
    """Yield a file's pages in batches of bounded size."""
    filesystem, folder = _resolve_filesystem(uri)
    rows, size, page_count = [], 0, 0
    with filesystem.open_input_stream(f"{folder}/{name}", None, _BATCH_BYTES) as stream:
        for page in records.read_pages(stream):
            rows.append({**page._asdict(), "file": name})
            size, page_count = size + page.payload_bytes + _HEADER_BYTES, page_count + 1
            if size >= _BATCH_BYTES:
                yield rows
                rows, size = [], 0
    if page_count != expected_count:
        raise ValueError(
            f"{name} holds {page_count} pages, but the manifest lists {expected_count}"
        )
    yield rows


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI for PyArrow. Hadoop leaves paths unescaped and uses ``s3a`` for S3."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))
