"""Steps of the labelling stage, except tokenising and scoring, which are in ``language``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.functions.text import text_or_empty
from reeltide.language.lexicon import Lexicon
from reeltide.language.scoring import TEXT_COLUMN, score_and_label
from reeltide.sources.ingest import filter_accepted, parse_review_records
from reeltide.sources.tables import read_table


def review_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid review export records, each with its source file and record number."""
    return filter_accepted(
        parse_review_records(read_table(spark, data_dir, "review_files"))
    ).drop("encoding")


def texts_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled review's input text for scoring, or an empty string if missing."""
    text = text_or_empty(col(TEXT_COLUMN)).alias("text")
    return read_table(spark, data_dir, "labelled_reviews").select("line_id", text)


def labels_of_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled review's compound score and the sentiment label derived from it."""
    lexicon = Lexicon(read_table(spark, data_dir, "sentiment_lexicon"))
    scored_reviews = score_and_label(
        read_table(spark, data_dir, "labelled_reviews"), lexicon
    )
    return scored_reviews.select("line_id", "compound", "sentiment")
