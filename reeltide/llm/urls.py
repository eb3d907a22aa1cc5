"""URL filtering with explicit allow/block rules and a classifier as the fallback.

The classifier is logistic regression on hashed character n-grams of host and path (Kan and Thi,
"Fast Webpage Classification Using URL Features", 2005). It is trained on a small labelled table,
and feature hashing fixes its size, so inference runs per partition without a shuffle.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from reeltide.llm.frames import pack_rows, row_text, unpack_rows
from reeltide.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_NUM_FEATURES = 2**16


class UrlRule(NamedTuple):
    """An allow/block rule for a path prefix on a lower-case host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/es/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def fit_url_classifier(
    labelled: DataFrame, max_training_rows: int = 100_000, reg_param: float = 0.003
) -> LogisticRegressionModel | None:
    """Fit on ``url`` and the boolean label ``blocked``. Return None if either class is missing.

    At most ``max_training_rows`` distinct rows are used, sampled by hash. Rows with nulls are
    ignored, and a URL with both labels counts towards both classes.
    """
    valid_rows = labelled.select(
        "url", col("blocked").cast("boolean").cast("double")
    ).dropna()
    sampled = (
        valid_rows.distinct()
        .orderBy(xxhash64("url", "blocked"))
        .limit(max_training_rows)
    )
    examples = materialize(_with_features(sampled).select("features", "row.blocked"))
    if examples.select("blocked").distinct().count() < 2:
        return None
    estimator = LogisticRegression(
        labelCol="blocked", regParam=reg_param, standardization=False
    )
    return estimator.setTol(1e-4).fit(examples)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: LogisticRegressionModel | None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify ``url``, adding ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, URLs
    scoring above the threshold are blocked. Without a classifier, every score is 0.

    A URL that is null or lacks ``://`` has an empty host and path and scores 0. Long URLs are not
    truncated, and duplicate rows get the same verdict. Other columns pass through unless they
    collide with an output column, and empty input gives empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    df = _with_features(pages)
    host = col("host")
    path = col("path")
    score = lit(0.0)
    if classifier:
        df = classifier.transform(df)
        score = when(
            concat(host, path) != "", vector_to_array("probability")[1]
        ).otherwise(0.0)

    def build_decision(rule_name: str | None, verdict: Column) -> Column:
        return struct(
            lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    rule_decisions = [
        when(rule.fits(host, path), build_decision(rule.name, lit(rule.verdict)))
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule)
        )
    ]
    fallback = build_decision(
        None, when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    )
    classified = df.withColumn("score", score).withColumn(
        "by", coalesce(*rule_decisions, fallback)
    )
    return unpack_rows(
        classified,
        host=host,
        path=path,
        rule=col("by.rule"),
        verdict=col("by.verdict"),
        block_score=col("score"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(row_text("url"), _HOST_PATH_PATTERN, group) for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    url_parts = pack_rows(df).select("row", host.alias("host"), path.alias("path"))
    ngrams = url_parts.withColumn(
        "grams", concat(_char_ngrams("host"), _char_ngrams("path"))
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(ngrams)


def _char_ngrams(part: str) -> Column:
    """Return a URL part's n-grams, prefixed with its name. Digits and separators are normalized."""
    normalized = translate(
        format_string(".%s.", lower(part)), "-_/123456789", "...000000000"
    )
    ngrams = [
        regexp_extract_all(normalized, lit(f"(?s)(?=(.{{{n}}}))."), 1)
        for n in _NGRAM_LENGTHS
    ]
    return transform(concat(*ngrams), lambda ngram: concat(lit(f"{part}:"), ngram))
