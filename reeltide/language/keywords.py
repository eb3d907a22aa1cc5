"""Per-film keywords, sentiment drivers and TF-IDF similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    log,
    lower,
    when,
)

from reeltide.films.catalog import get_distinct_titles
from reeltide.functions.text import extract_words
from reeltide.language.lexicon import Lexicon
from reeltide.language.scoring import TEXT_COLUMN, with_token_values
from reeltide.operators.joins import lookup_join
from reeltide.operators.picking import top_n_per_key
from reeltide.operators.similarity import find_similar_pairs
from reeltide.operators.sizing import spread
from reeltide.reviews.typed import filter_titled
from reeltide.sources.scratch import materialize

_MIN_CONTRIBUTION = 1e-6
_TIE_TOLERANCE = 1e-9


def compute_term_frequencies(reviews: DataFrame) -> DataFrame:
    """Count the occurrences of each word in each title's reviews."""
    word = explode(extract_words(col(TEXT_COLUMN))).alias("word")
    title_words = spread(filter_titled(reviews)).select("movie_title", word)
    return title_words.groupBy("movie_title", "word").agg(count("*").alias("uses"))


def with_tfidf_scores(term_freqs: DataFrame) -> DataFrame:
    """Add the TF-IDF ``score``: term frequency × ln(total titles / titles containing the word)."""
    term_freqs = materialize(term_freqs)
    total_titles = term_freqs.select(count_distinct("movie_title")).scalar()
    doc_freqs = term_freqs.groupBy("word").agg(count("*").alias("titles"))
    score = col("uses") * log(total_titles / col("titles"))
    return lookup_join(term_freqs, doc_freqs, ["word"]).select(
        *term_freqs.columns, score.alias("score")
    )


def film_keywords(reviews: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` words for each title, ranked by TF-IDF score."""
    tfidf = with_tfidf_scores(compute_term_frequencies(reviews)).filter(
        col("score") > 0
    )
    top_keywords = top_n_per_key(
        tfidf, ["movie_title"], [F.round("score", 6).desc(), "word"], top_n
    )
    return top_keywords.select("movie_title", "place", "word", "uses", "score")


def rank_sentiment_tokens(
    reviews: DataFrame, lexicon: Lexicon, top_n: int = 3
) -> DataFrame:
    """Return each title's top positive and negative lexicon tokens by sentiment contribution."""
    contribution = col("contribution")
    polarity = when(contribution > 0, "positive").otherwise("negative")
    token_totals = (
        with_token_values(filter_titled(reviews), lexicon)
        .select(
            "movie_title",
            inline(arrays_zip("_tokens", "_values")).alias("token", "value"),
        )
        .filter(col("value").isNotNull())
        .groupBy("movie_title", lower("token").alias("token"))
        .agg(count("*").alias("uses"), F.sum("value").alias("contribution"))
        .filter(F.abs(contribution) > _MIN_CONTRIBUTION)
        .withColumn("side", polarity)
    )
    # Each window partition has at most one row per lexicon token, regardless of review count.
    magnitude = F.abs(contribution)
    partition_cols = ["movie_title", "side"]
    window = Window.partitionBy(*partition_cols).orderBy(magnitude.desc(), "token")
    with_tier_breaks = token_totals.withColumn(
        "falls", lag(magnitude).over(window) - magnitude > _TIE_TOLERANCE
    )
    with_tiers = with_tier_breaks.withColumn("tier", count_if("falls").over(window))
    top_tokens = top_n_per_key(with_tiers, partition_cols, ["tier", "token"], top_n)
    return top_tokens.select(
        "movie_title", "side", "place", "token", "uses", "contribution"
    )


def similar_films(
    reviews: DataFrame,
    catalog: DataFrame,
    min_cosine: float = 0.2,
    min_words: int = 100,
    recall: float = 0.97,
) -> DataFrame:
    """Find pairs of catalog titles by TF-IDF cosine similarity, skipping those below ``min_words``."""
    term_freqs = materialize(compute_term_frequencies(reviews))
    eligible_titles = (
        term_freqs.groupBy("movie_title")
        .agg(F.sum("uses").alias("words"))
        .filter(col("words") >= min_words)
        .join(get_distinct_titles(catalog), "movie_title")
        .select("movie_title")
    )
    tfidf = with_tfidf_scores(lookup_join(term_freqs, eligible_titles, ["movie_title"]))
    pairs = find_similar_pairs(
        tfidf.select("movie_title", "word", "score"), min_cosine, recall
    )
    return pairs.toDF("title_a", "title_b", "cosine")
