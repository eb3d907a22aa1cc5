"""Word statistics. Counts are pre-aggregated within each task, so frequent words cause no skew."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from reeltide.films.catalog import get_first_release_dates
from reeltide.functions.columns import evaluate_once
from reeltide.functions.numbers import safe_stddev_pop
from reeltide.functions.text import extract_distinct_words, extract_words
from reeltide.functions.times import before_release
from reeltide.language.scoring import TEXT_COLUMN
from reeltide.operators.frequent import find_frequent_values
from reeltide.operators.joins import lookup_join
from reeltide.operators.sizing import (
    estimate_scan_tasks,
    rows_per_task,
    spread,
    choose_task_count,
)
from reeltide.sources.scratch import materialize

# A task that aggregates whole films holds partial and final counts at once, and partition skew can
# double its rows. A quarter of an input split per task keeps it within the memory of one split.
_TASKS_PER_SPLIT = 4


def build_vocabulary(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return every word with its occurrence, review and film counts, and its lexicon kind."""
    # Sorting makes repeats of a word adjacent, so counting only the last counts each review once.
    is_last_occurrence = ~col("following").eqNullSafe(col("word"))
    lexicon_kinds = lexicon.select(
        col("token").alias("word"), col("kind").alias("lexicon_kind")
    )

    def count_words(df: DataFrame) -> DataFrame:
        return (
            _explode_bigrams(df, sort_array(extract_words(col(TEXT_COLUMN))))
            .groupBy("word", "movie_title")
            .agg(count("*").alias("uses"), count_if(is_last_occurrence).alias("rows"))
        )

    return (
        _count_words_by_film(reviews.select("movie_title", TEXT_COLUMN), count_words)
        .groupBy("word")
        .agg(
            F.sum("uses").alias("occurrences"),
            F.sum("rows").alias("review_rows"),
            count("movie_title").alias("films"),
        )
        .join(lexicon_kinds, "word", "left")
    )


def lexicon_candidates(
    reviews: DataFrame, lexicon: DataFrame, min_films: int = 5, min_z: float = 2.0
) -> DataFrame:
    """Find out-of-lexicon words whose reviews are rated unusually high or low across several films.

    ``z`` is the difference between those reviews' mean rating and the overall mean, in standard
    errors.
    """
    rating_stats = reviews.select(
        struct(
            avg("rating").alias("mean"),
            safe_stddev_pop(col("rating")).alias("deviation"),
        )
    ).scalar()
    z_numerator = (col("mean_rating") - rating_stats["mean"]) * sqrt("reviews")

    def count_words(df: DataFrame) -> DataFrame:
        return (
            df.filter(col("rating").isNotNull())
            .select(
                "movie_title",
                "rating",
                explode(extract_distinct_words(col(TEXT_COLUMN))).alias("word"),
            )
            .groupBy("word", "movie_title")
            .agg(count("rating").alias("rated"), F.sum("rating").alias("rating_sum"))
        )

    return (
        _count_words_by_film(
            reviews.select("movie_title", "rating", TEXT_COLUMN), count_words
        )
        .groupBy("word")
        .agg(
            F.sum("rated").alias("reviews"),
            count("movie_title").alias("films"),
            (F.sum("rating_sum") / F.sum("rated")).alias("mean_rating"),
        )
        .withColumn("z", try_divide(z_numerator, rating_stats["deviation"]))
        .filter((col("films") >= min_films) & (F.abs("z") >= min_z))
        .join(lexicon.select(col("token").alias("word")), "word", "left_anti")
    )


def compute_vocabulary_shift(
    reviews: DataFrame, catalog: DataFrame, min_reviews: int = 10
) -> DataFrame:
    """Compute each word's smoothed odds ratio of pre-release to post-release usage."""
    is_pre_release = before_release(col("review_time"), col("release_date")).alias(
        "early"
    )
    flagged_reviews = lookup_join(
        reviews, get_first_release_dates(catalog), ["movie_title"]
    ).select(is_pre_release, TEXT_COLUMN)
    # Append a null sentinel word to every review so the totals are computed in the same pass.
    word = explode(
        array_append(extract_distinct_words(col(TEXT_COLUMN)), lit(None).cast("string"))
    )
    word_counts = materialize(
        spread(flagged_reviews)
        .select("early", word.alias("word"))
        .groupBy("word")
        .agg(
            count_if("early").alias("early_reviews"),
            count_if(~col("early")).alias("late_reviews"),
        )
    )
    totals = word_counts.filter(col("word").isNull()).select(struct("*")).scalar()

    def compute_odds(count_col: str) -> Column:
        return (col(count_col) + 0.5) / (totals[count_col] - col(count_col) + 0.5)

    frequent_words = word_counts.dropna().filter(
        col("early_reviews") + col("late_reviews") >= min_reviews
    )
    return frequent_words.withColumn(
        "odds_ratio", compute_odds("early_reviews") / compute_odds("late_reviews")
    )


def find_frequent_phrases(reviews: DataFrame, min_support: float = 0.0002) -> DataFrame:
    """Find the bigrams whose share of all bigrams is at least ``min_support``.

    Bigrams down to three quarters of that share may also be returned; see ``find_frequent_values``.
    """
    phrase = concat("word", lit(" "), "following").alias("phrase")
    phrases = _explode_bigrams(spread(reviews), extract_words(col(TEXT_COLUMN))).select(
        phrase
    )
    return find_frequent_values(phrases, min_support, error=min_support / 4)


def _count_words_by_film(
    reviews: DataFrame, count_words: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition reviews by title, then apply ``count_words``, which groups by word and title.

    Shuffling the texts is much cheaper than shuffling a row per word and title. A title with more
    than one task's share of the reviews is a hot key: it isn't repartitioned by title, and its
    partial counts are shuffled instead.
    """
    spark = reviews.sparkSession
    num_tasks = choose_task_count(
        reviews, _TASKS_PER_SPLIT * estimate_scan_tasks(reviews)
    )
    max_partitions = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    title_counts = reviews.groupBy(col("movie_title").alias("title")).count()
    avg_partition_rows = title_counts.select(F.sum("count") / max_partitions).scalar()
    hot_threshold = least(avg_partition_rows, lit(rows_per_task(spark)))
    hot_titles = materialize(
        title_counts.filter(col("count") > hot_threshold).select("title")
    )
    join_condition = col("movie_title").eqNullSafe(col("title"))
    regular_reviews = reviews.join(hot_titles, join_condition, "left_anti").repartition(
        num_tasks, "movie_title"
    )
    hot_reviews = spread(reviews.join(hot_titles, join_condition, "left_semi"))
    return count_words(regular_reviews).unionByName(count_words(hot_reviews))


def _explode_bigrams(reviews: DataFrame, word_array: Column) -> DataFrame:
    """Explode the array into one row per ``word``, with the ``following`` word or null at the end."""
    bigrams = evaluate_once(
        word_array, lambda words: arrays_zip(words, F.slice(words, 2, size(words)))
    )
    return reviews.select("*", inline(bigrams).alias("word", "following"))
