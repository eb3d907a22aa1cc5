"""Detect benchmark questions in a corpus, even when their numbers, names or units were changed.

Texts are normalised to templates that replace each such *slot* with a typed placeholder, so "Ann
walks 3 km" and "Bo Li walks 12.5 miles" both become "<name> walks <number> <unit>". Sliding windows
over the templates are joined on their hashes. Matches at the same offset form an alignment, which
counts only if its substitutions are consistent: where the question repeats a value, the document
must too. All steps use native Spark expressions.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    explode_outer,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from reeltide.functions.columns import evaluate_once
from reeltide.llm.arrays import count_covered_positions
from reeltide.llm.frames import (
    ROW_KEY,
    pack_with_row_key,
    pack_rows,
    row_text,
    unpack_rows,
    join_findings,
)
from reeltide.operators.joins import lookup_join
from reeltide.operators.sizing import spread
from reeltide.operators.thinning import split_by_bloom_filter
from reeltide.sources.scratch import materialize

# Numbers written as English words.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen""".split()
)

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch
inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms oz ounce ounces lb
lbs pound pounds ton tons ml liter liters litre litres cup cups gallon gallons second seconds minute
minutes hour hours day days week weeks month months year years mph kph cent cents dollar dollars
euro euros yen percent degree degrees""".split()

# Matches a number with its separators, consecutive capitalised words, or any other word.
_TOKEN_PATTERN = (
    r"[0-9]++(?:[.,/][0-9]++)*+"
    r"|\p{Lu}\p{Ll}[\p{L}\p{M}]*+(?: \p{Lu}\p{Ll}[\p{L}\p{M}]*+)*+"
    r"|[\p{L}\p{M}]++"
)
_MIN_WINDOW_SIZE = 4


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark question.

    Matching template windows of ``window`` tokens must cover at least ``least_tokens`` tokens of the
    question, or all of a shorter question. ``least_consistency`` is the minimum ratio of distinct
    question slot values to distinct substitutions within an alignment.
    """

    window: int = 8
    least_tokens: int = 13
    least_consistency: float = 0.8


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag documents that contain items from ``benchmark_df``, which has ``item_id`` and ``text``.

    Adds ``contaminated``, the sorted ``item_ids``, the maximum ``coverage`` of any matched item
    (0 to 1), and ``reparameterised`` (whether any slot value changed). Case and punctuation are
    ignored, except that capitalised words are treated as names.

    Null and empty documents are clean, long documents are not truncated, and duplicate rows get the
    same result. Items that are null, under four tokens or mostly slots are too generic and never
    match. Tied items are all listed, with ids deduplicated. Other columns pass through unless they
    share a result column's name. An empty corpus yields no rows; an empty benchmark flags nothing.
    """
    leaks_by_doc = _find_leaks(docs_df, benchmark_df, config).groupBy(*ROW_KEY)
    findings_df = leaks_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.max("reparameterised").alias("reparameterised"),
    )
    return unpack_rows(
        join_findings(pack_with_row_key(docs_df), materialize(findings_df)),
        contaminated=col("coverage").isNotNull(),
        item_ids=coalesce("item_ids", array()),
        coverage=zeroifnull("coverage"),
        reparameterised=coalesce("reparameterised", lit(False)),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged."""
    leaks_df = materialize(_find_leaks(docs_df, benchmark_df, config).select(*ROW_KEY))
    candidates_df, clean_df = split_by_bloom_filter(
        pack_with_row_key(docs_df), leaks_df, ROW_KEY
    )
    return unpack_rows(
        candidates_df.join(leaks_df, ROW_KEY, "left_anti").unionByName(clean_df)
    )


def to_template_token(token: Column) -> Column:
    """Replace a number, unit or name with its placeholder, and lowercase any other token."""

    def classify(lowercase: Column) -> Column:
        # A token starts with a digit or a letter, and only digits sort before a colon.
        return (
            when((token < ":") | lowercase.isin(NUMBER_WORDS), "<number>")
            .when(lowercase.isin(UNITS), "<unit>")
            .when((token != lowercase) & token.rlike(r"^\p{Lu}\p{Ll}"), "<name>")
            .otherwise(lowercase)
        )

    return evaluate_once(lower(token), classify)


def _find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per document and matched case variant of a benchmark item."""
    index_df = materialize(_build_item_windows(benchmark_df, config.window))
    widths = [width for (width,) in index_df.select("width").distinct().collect()]
    templates_df = _build_templates(
        pack_with_row_key(spread(docs_df)).select(*ROW_KEY, row_text().alias("text"))
    )
    hits_df, _ = split_by_bloom_filter(
        _explode_windows(templates_df, widths or [config.window]), index_df, ["window"]
    )
    windows_df = hits_df.select(
        *ROW_KEY, "window", "start", _slice_window("tokens").alias("found")
    )

    def to_substitution(slot: Column) -> Column:
        doc_value = lower(col("found")[slot["offset"]])
        return struct(slot["value"].alias("asked"), doc_value.alias("found"))

    matches_df = lookup_join(materialize(windows_df), index_df, ["window"]).select(
        *ROW_KEY,
        "item_id",
        "reading",
        "length",
        "width",
        "item_start",
        (col("start") - col("item_start")).alias("shift"),
        explode_outer(transform("slots", to_substitution)).alias("filling"),
    )
    pair_keys = [*ROW_KEY, "item_id", "reading", "length", "width"]
    alignments_df = matches_df.groupBy(*pair_keys, "shift").agg(
        collect_set("item_start").alias("starts"),
        collect_set("filling").alias("fillings"),
    )
    num_item_values = F.size(array_distinct("fillings.asked"))
    consistent_df = alignments_df.filter(
        num_item_values >= config.least_consistency * F.size("fillings")
    )
    has_changed_slot = exists("fillings", lambda slot: slot["asked"] != slot["found"])
    positions_df = consistent_df.select(
        *pair_keys, has_changed_slot.alias("changed"), explode("starts").alias("at")
    )
    overlaps_df = positions_df.groupBy(*pair_keys).agg(
        count_covered_positions(collect_set("at"), col("width")).alias("tokens"),
        F.max("changed").alias("reparameterised"),
    )
    has_min_overlap = col("tokens") >= least("length", lit(config.least_tokens))
    return overlaps_df.filter(has_min_overlap).withColumn(
        "coverage", col("tokens") / col("length")
    )


def _build_item_windows(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    """Build each benchmark item's windows with their slot values. A short item is a single window."""
    # Names can't be detected in an all-lowercase or all-uppercase copy, so index those variants too.
    text = row_text()
    case_variants = array_distinct(array(text, lower(text), lower(upper(text))))
    items_df = (
        pack_rows(benchmark_df)
        .select("row.item_id", explode(case_variants).alias("text"))
        .distinct()
    )
    templates_df = _build_templates(items_df.withColumn("reading", xxhash64("text")))
    widths = list(range(min(_MIN_WINDOW_SIZE, window_size), window_size + 1))
    windows_df = _explode_windows(
        templates_df.withColumn("length", F.size("tokens")), widths
    )

    def extract_slot(token: Column, offset: Column) -> Column:
        is_slot = to_template_token(token).startswith("<")
        return when(
            is_slot, struct(offset.alias("offset"), lower(token).alias("value"))
        )

    slots = array_compact(transform(_slice_window("tokens"), extract_slot)).alias(
        "slots"
    )
    widest_df = windows_df.filter(col("width") == least("length", lit(window_size)))
    index_df = widest_df.select(
        "window",
        "item_id",
        "reading",
        "length",
        "width",
        col("start").alias("item_start"),
        slots,
    )
    # Require at least three literal words so that arbitrary sequences of numbers don't match.
    return index_df.filter(col("width") - F.size("slots") >= least("width", lit(3)))


def _build_templates(texts_df: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``tokens`` and a ``template`` array of hashed template tokens."""
    tokens_df = texts_df.withColumn(
        "tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    return tokens_df.withColumn(
        "template", transform("tokens", lambda t: xxhash64(to_template_token(t)))
    )


def _explode_windows(templates_df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode templates into one row per ``width`` and ``start``, with the hash in ``window``."""
    start = col("start")
    width = col("width")
    template = col("template")
    last_start = F.size(template) - width
    hashes = [
        when(width == size, xxhash64(*[get(template, start + i) for i in range(size)]))
        for size in widths
    ]
    return (
        templates_df.withColumn("width", explode(lit(widths)))
        .withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("window", reduce(coalesce, hashes))
    )


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, col("start") + 1, col("width"))
