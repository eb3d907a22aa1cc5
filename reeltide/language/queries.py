"""Review text queries over the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reeltide.language import audits, keywords, morphemes, scoring, vocabulary
from reeltide.language.lexicon import Lexicon
from reeltide.reviews.typed import read_reviews_and_catalog, read_typed_reviews
from reeltide.sources.tables import read_table


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled review's tokens as an array and as a space-separated string."""
    tokenized = scoring.tokenize(_load_labelled_reviews(spark, data_dir))
    return tokenized.select("line_id", "tokens", "processed_text")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled review's compound score (-1 to 1) and valence token count."""
    scored = scoring.score_reviews(
        _load_labelled_reviews(spark, data_dir), Lexicon(_entries(spark, data_dir))
    )
    return scored.select("line_id", "valence_tokens", "compound")


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word in the raw reviews with its frequency counts and lexicon kind."""
    return vocabulary.build_vocabulary(_log(spark, data_dir), _entries(spark, data_dir))


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-lexicon words associated with unusually high or low ratings across films."""
    reviews = read_typed_reviews(spark, data_dir)
    return vocabulary.lexicon_candidates(reviews, _entries(spark, data_dir))


def release_vocabulary_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word usage in pre-release and post-release reviews."""
    return vocabulary.compute_vocabulary_shift(
        *read_reviews_and_catalog(spark, data_dir)
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent bigrams in the raw reviews, with bounded-error counts."""
    return vocabulary.find_frequent_phrases(_log(spark, data_dir))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per writing system, the reviews that are neutral because they have no valence token."""
    return audits.compute_lexicon_coverage(
        _log(spark, data_dir), Lexicon(_entries(spark, data_dir))
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate lexicon labels against stored labels and review ratings."""
    return audits.label_agreement(
        _load_labelled_reviews(spark, data_dir), Lexicon(_entries(spark, data_dir))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement with the stored labels at each neutral threshold."""
    return audits.threshold_sweep(
        _load_labelled_reviews(spark, data_dir), Lexicon(_entries(spark, data_dir))
    )


def film_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's top ten keywords by TF-IDF score."""
    return keywords.film_keywords(_load_labelled_reviews(spark, data_dir))


def film_sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's top positive and negative lexicon tokens by sentiment contribution."""
    return keywords.rank_sentiment_tokens(
        _load_labelled_reviews(spark, data_dir), Lexicon(_entries(spark, data_dir))
    )


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of films whose reviews use similar vocabulary."""
    return keywords.similar_films(*read_reviews_and_catalog(spark, data_dir))


def segment_morphemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw reviews' Hangul words into stem and particle, with the stem's lexicon entry."""
    return morphemes.segment_words(_log(spark, data_dir), _entries(spark, data_dir))


def label_reviews_by_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the raw reviews, also matching lexicon words that have a particle attached."""
    raw_reviews = _log(spark, data_dir)
    lexicon = Lexicon(_entries(spark, data_dir))
    return scoring.label(
        raw_reviews, morphemes.expand_lexicon_with_inflections(lexicon, raw_reviews)
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_reviews")


def _load_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_reviews")


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")
