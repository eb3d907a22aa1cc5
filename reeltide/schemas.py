"""Input table schemas, and validation that fails a job early on a schema mismatch."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]

SCRAPED_FIELDS = ("movie_title", "review_contents", "review_rating", "review_timestamp")
_SCRAPED_SCHEMA = dict.fromkeys(SCRAPED_FIELDS, "string")
_SCRAPED_STRUCT = ",".join(f"{name}:string" for name in SCRAPED_FIELDS)

CATALOG_FIELDS: Schema = {
    "movie_title": "string",
    "release_date": "string",
    "genre": "string",
    "distributor": "string",
    "screens": "int",
    "audience_3weeks": "bigint",
}

TABLES: Mapping[str, Schema] = {
    "raw_reviews": {
        "review_id": "bigint",
        **_SCRAPED_SCHEMA,
        "crawled_at": "timestamp_ntz",
    },
    "labelled_reviews": {"line_id": "bigint", **_SCRAPED_SCHEMA, "sentiment": "string"},
    "film_catalog": {"entry_id": "bigint", **CATALOG_FIELDS},
    "catalog_files": {
        "file_id": "bigint",
        "file_name": "string",
        "delivered_at": "timestamp_ntz",
        "content": "binary",
    },
    "review_files": {"file_id": "bigint", "file_name": "string", "content": "binary"},
    "page_snapshots": {
        "snapshot_id": "bigint",
        "url": "string",
        "search_query": "string",
        "status": "int",
        "html": "string",
        "fetched_at": "timestamp_ntz",
    },
    "review_batches": {
        "batch_id": "bigint",
        "link": "string",
        "crawled_at": "timestamp_ntz",
        "reviews": f"array<struct<{_SCRAPED_STRUCT}>>",
    },
    "sentiment_lexicon": {"token": "string", "kind": "string", "weight": "double"},
    "lexicon_edits": {
        "edit_id": "bigint",
        "token": "string",
        "kind": "string",
        "weight": "double",
        "edited_at": "timestamp_ntz",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Return ``df`` if it has all ``columns``; otherwise raise an error naming ``source``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{source} lacks the columns {missing}; it has {df.columns}")
    return df


def require_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Return ``df`` if it has every column of ``schema`` with the declared type."""
    actual_types = dict(require_columns(df, schema, source).dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {expected_type}"
        for name, expected_type in schema.items()
        if actual_types[name] != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{source} has mistyped columns: {'; '.join(mismatches)}")
    return df


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
