"""Looking up review tokens in the sentiment lexicon."""

import json

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    from_json,
    get,
    lit,
    pmod,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
)

from reeltide.functions.columns import evaluate_once
from reeltide.functions.numbers import finite_or_zero
from reeltide.operators.joins import lookup_join
from reeltide.schemas import TABLES, require_columns
from reeltide.sources.inputs import read_table_or_csv

MAX_INLINE_ENTRIES = 20_000
_ENTRIES_PER_BUCKET = 2


class Lexicon:
    """A lookup table of ``(token, kind, weight)`` with unique lower-case tokens.

    A lexicon of up to ``inline_limit`` entries is embedded in the query plan as a literal, so
    scoring needs no shuffle. A larger one falls back to a join. Both give the same result.
    """

    def __init__(
        self, table: DataFrame, inline_limit: int = MAX_INLINE_ENTRIES
    ) -> None:
        require_columns(table, TABLES["sentiment_lexicon"], "the lexicon")
        self.table = table.select(*TABLES["sentiment_lexicon"])
        entry = struct(
            "kind", finite_or_zero(col("weight").cast("double")).alias("weight")
        )
        self._entries = table.select("token", entry.alias("entry"))
        entry_rows = self._entries.withColumn("hash", F.hash("token")).take(
            inline_limit + 1
        )
        self._buckets = (
            _build_bucket_literal(entry_rows)
            if len(entry_rows) <= inline_limit
            else None
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Lexicon":
        """Read a lexicon from the table or UTF-8 CSV at ``path``."""
        return cls(read_table_or_csv(spark, path, TABLES["sentiment_lexicon"]))

    def look_up(self, df: DataFrame, tokens_col: str, into: str) -> DataFrame:
        """Add the array column ``into`` with ``(kind, weight)`` or null per lower-case token."""
        if self._buckets is None:
            return self._join(df, tokens_col, into)

        def lookup_entries(buckets: Column) -> Column:
            return transform(
                tokens_col, lambda token: _lookup_bucket_entry(buckets, token)
            )

        return df.withColumn(into, evaluate_once(self._buckets, lookup_entries))

    def _join(self, df: DataFrame, tokens_col: str, into: str) -> DataFrame:
        """Look up each distinct text once via a join. Each group collects only one text's tokens."""
        with_digest = df.withColumn(
            "_digest", unhex(sha2(array_join(tokens_col, " "), 256))
        )
        exploded_tokens = (
            with_digest.select("_digest", tokens_col)
            .dropDuplicates(["_digest"])
            .select("_digest", posexplode_outer(tokens_col).alias("place", "token"))
        )
        sorted_entries = sort_array(collect_list(struct("place", "entry")))
        entries_by_digest = (
            lookup_join(exploded_tokens, self._entries, ["token"], "left")
            .groupBy("_digest")
            .agg(
                F.slice(sorted_entries["entry"], 1, count("place").cast("int")).alias(
                    into
                )
            )
        )
        return lookup_join(with_digest, entries_by_digest, ["_digest"]).drop("_digest")


def _build_bucket_literal(entry_rows: list[Row]) -> Column:
    """Bucket entries by token hash into an array of small maps, as Spark map lookups are linear."""
    buckets = [{} for _ in range(len(entry_rows) // _ENTRIES_PER_BUCKET + 1)]
    for row in entry_rows:
        buckets[row["hash"] % len(buckets)][row["token"]] = row["entry"].asDict()
    schema = "array<map<string, struct<kind: string, weight: double>>>"
    return from_json(lit(json.dumps(buckets, ensure_ascii=False)), schema)


def _lookup_bucket_entry(buckets: Column, token: Column) -> Column:
    return try_element_at(get(buckets, pmod(F.hash(token), size(buckets))), token)
