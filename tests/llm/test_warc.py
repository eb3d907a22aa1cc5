"""Tests for WARC round trips, deterministic output and corruption detection."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from reeltide.llm.warc import ArchiveLayout, read_manifest, read_warc, write_warc
from tests.llm.corpus import text, with_conflicting_columns
from tests.support import assert_same_rows, create_df

LAYOUT = ArchiveLayout(shard_bytes=50_000, file_bytes=8_000)
SHARED = "é" * 500
SMALL = "x" * 999
TWICE = text(1, 200)
# Synthetic page content that mimics a WARC record boundary.
FORGED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"

RESPONSES = [
    *((n, f"http://a.test/{n}", text(n, 300)) for n in range(10, 70)),
    *[
        (1, None, None),
        (2, "", ""),
        (3, "http://a.test/", FORGED_WARC_HEADER),
        (4, "u", text(4, 20_000)),
    ],
    *[
        (5, "u", SMALL),
        (5, "u", SMALL),
        (None, "u", SMALL),
        (6, "u", TWICE),
        (99, "b", SHARED),
    ],
]
REVISITS = [(7, "u", SHARED, 99), (None, None, SHARED, 99), (99, "a", SHARED, 99)]
REVISITS += [(6, "u", TWICE, 6)]


def create_pages_df(spark, rows):
    schema = "page_id bigint, url string, html string"
    return with_conflicting_columns(create_df(spark, schema, [row[:3] for row in rows]))


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "with space")
    write_warc(create_pages_df(spark, RESPONSES + REVISITS), archive_dir, LAYOUT)
    return archive_dir


def test_pages_round_trip(spark, archive):
    def compute_size_and_digest(html):
        payload = (html or "").encode()
        return len(payload), hashlib.sha1(payload).hexdigest()

    expected = [
        (page_id, url, *compute_size_and_digest(html), "response", None, html or "")
        for page_id, url, html in RESPONSES
    ]
    expected += [
        (page_id, url, *compute_size_and_digest(html), "revisit", refers_to, None)
        for page_id, url, html, refers_to in REVISITS
    ]
    assert_same_rows(read_warc(spark, archive).drop("file"), expected)


def test_files_are_sorted_split_by_size_and_listed_in_manifest(spark, archive):
    warc_files = read_warc_files(archive)
    manifest = read_manifest(spark, archive).collect()
    assert (
        1 < len({entry.shard for entry in manifest}) < len(manifest) == len(warc_files)
    )
    for entry in manifest:
        assert entry.sha256 == hashlib.sha256(warc_files[entry.file]).hexdigest()
        assert len(warc_files[entry.file]) <= LAYOUT.file_bytes or entry.records == 1
    content = gzip.decompress(b"".join(warc_files.values()))
    page_ids = [int(page_id) for page_id in re.findall(rb"\nPage-ID: (\d+)", content)]
    record_ids = re.findall(rb"WARC-Record-ID: (\S+)", content)
    assert page_ids == sorted(page_ids)
    assert len(set(record_ids)) == len(record_ids)
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", content)) <= set(record_ids)


def test_retry_writes_identical_bytes_and_corruption_is_detected(
    spark, archive, tmp_path
):
    first_file = tmp_path / next(iter(read_warc_files(archive)))
    first_file.write_text("made-up remains of an attempt that never committed")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(
        create_pages_df(spark, (RESPONSES + REVISITS)[::-1]).repartition(5),
        str(tmp_path),
        LAYOUT,
    )
    assert read_warc_files(tmp_path) == read_warc_files(archive)
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, []), str(tmp_path))

    corrupted_content = gzip.decompress(first_file.read_bytes()).replace(
        b"200 OK", b"200 NO"
    )
    first_file.write_bytes(gzip.compress(corrupted_content))
    with pytest.raises(PythonException, match="damaged record"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
