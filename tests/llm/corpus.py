"""Small test corpora with edge-case rows. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import as_tuples, assert_same_rows, create_df, get_physical_plan

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """row id_hash text_hash digest words tokens spans score Kept count start value rate
copies features prediction class_id n_words coverage prefix_tokens shard _code _salt a.b""".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices("bcdfghjklmnpvwxz", k=5)) for _ in range(num_words)]


def text(seed: int, num_words: int = 80) -> str:
    return " ".join(generate_words(seed, num_words))


def split_words(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "één\N{NO-BREAK SPACE}woord 😀"),
    (9005, text(9005, 20_000)),
    (9006, text(9006)),
    (9006, text(9006)),
    (9007, text(9007)),
    (9007, text(9008)),
    (None, text(9009)),
    (None, None),
]


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )


def collect_results(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, asserting that all other conflicting columns are unchanged."""
    table = result_df.toArrow()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    for name in CONFLICTING_COLUMNS:
        assert name.lower() in columns or set(table[name].to_pylist()) <= {"mine"}
    return as_tuples(table.select(columns))


def assert_results(
    result_df: DataFrame, columns: str, expected: Iterable[tuple]
) -> None:
    assert_same_rows(collect_results(result_df, *columns.split()), expected)


def assert_no_python_udfs(result_df: DataFrame) -> None:
    assert not re.search("EvalPython|InPandas|InArrow", get_physical_plan(result_df))
