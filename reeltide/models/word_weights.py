"""Learn weights for out-of-lexicon words by ridge regression on ratings or by label propagation.

Both methods keep their word vectors in DataFrames, so they scale to any vocabulary size.
"""

from numpy.polynomial import Polynomial
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, var_pop, when

from reeltide.functions.numbers import finite_or_zero
from reeltide.functions.sentiment import VALENCE
from reeltide.language.scoring import TEXT_COLUMN
from reeltide.models.word_matrix import word_matrix
from reeltide.sources.scratch import RollingCheckpoint

_ROUNDING_TOLERANCE = 1e-9

# Per-word conjugate gradient state: review count, residual (r), search direction (p), and the
# product of the system matrix and the search direction (q = Ap).
_SOLVER_COLUMNS = ("reviews", "residual", "direction", "response")


def propagate_weights(
    reviews: DataFrame, lexicon: DataFrame, iterations: int = 10, min_reviews: int = 3
) -> DataFrame:
    """Propagate weights from valence words to out-of-lexicon words by review co-occurrence.

    Each iteration scores a review as the mean weight of its words, then sets the weight of every
    non-valence word to the mean score of its reviews.
    """
    weight = col("weight")
    is_seed = col("kind") == VALENCE
    review_mean = avg(col("review_sum") / col("length")).alias("review_mean")
    checkpoint = RollingCheckpoint()
    with word_matrix(reviews.select("line_id", TEXT_COLUMN)) as matrix:
        words = checkpoint.store(
            matrix.entries.groupBy("word")
            .agg(count("*").alias("reviews"))
            .join(lexicon.withColumnRenamed("token", "word"), "word", "left")
            .withColumn("weight", finite_or_zero(when(is_seed, weight)))
        )
        for _ in range(iterations):
            words = checkpoint.store(
                matrix.pass_through_reviews(words, "weight", review_mean)
                .withColumn(
                    "weight", when(is_seed, weight).otherwise(col("review_mean"))
                )
                .drop("review_mean")
            )
    new_words = words.filter(col("kind").isNull() & (col("reviews") >= min_reviews))
    final_weight = when(F.abs(weight) >= _ROUNDING_TOLERANCE, weight).otherwise(0.0)
    return new_words.select("word", "reviews", final_weight.alias("weight"))


def fit_ridge_weights(
    reviews: DataFrame,
    min_reviews: int = 5,
    penalty: float = 10.0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Estimate each word's effect on ratings by ridge regression with an unpenalized intercept.

    Centring the data removes the intercept. The normal equations are then solved by conjugate
    gradients with a Jacobi (diagonal) preconditioner, in one pass over the reviews per iteration.
    The optimality gap is at most |residual|^2 / penalty, so the solver stops once that bound
    guarantees the loss is within the relative ``tolerance`` of its minimum.
    """
    rated = reviews.select("line_id", "rating", TEXT_COLUMN).filter(
        col("rating").isNotNull()
    )
    n, mean, variance = rated.select(
        count("*"), avg("rating"), var_pop("rating")
    ).first()
    doc_freq, residual, direction, response = map(col, _SOLVER_COLUMNS)
    diagonal = doc_freq * (1 - doc_freq / n) + penalty
    loss = n * (variance or 0.0)
    step = 0.0
    prev_rho = float("inf")

    checkpoint = RollingCheckpoint()
    with word_matrix(rated) as matrix:
        words, sums = _checkpoint_with_sums(
            matrix.entries.groupBy("word")
            .agg(
                count("*").alias("reviews"),
                F.sum(col("rating") - mean).alias("residual"),
            )
            .filter(doc_freq >= min_reviews)
            .withColumns(dict.fromkeys(["weight", "direction", "response"], lit(0.0))),
            diagonal,
            checkpoint,
        )
        while True:
            weight = col("weight") + step * direction
            words = words.withColumns(
                {"weight": weight, "residual": residual - step * response}
            )
            gap_bound = sums["norm"](step) / penalty
            if not (loss > 0 and gap_bound > tolerance * (loss - gap_bound)):
                return words.select("word", "reviews", "weight")

            rho = sums["alignment"](step)
            beta = rho / prev_rho
            mean_sum = (sums["scaled_uses"](step) + beta * sums["uses"](step)) / n
            words = words.withColumn(
                "direction", residual / diagonal + beta * direction
            )
            product = F.sum(col("review_sum") - mean_sum).alias("product")
            words, sums = _checkpoint_with_sums(
                matrix.pass_through_reviews(words, "direction", product)
                .withColumn("response", col("product") + penalty * direction)
                .drop("product"),
                diagonal,
                checkpoint,
            )
            step = rho / sums["curvature"](step)
            loss, prev_rho = loss - step * rho, rho


def weights_to_lexicon(weights: DataFrame) -> DataFrame:
    """Convert learned weights to valence entries that can be added to the lexicon."""
    return weights.select(
        col("word").alias("token"), lit(VALENCE).alias("kind"), "weight"
    )


def _checkpoint_with_sums(
    words: DataFrame, diagonal: Column, checkpoint: RollingCheckpoint
) -> tuple[DataFrame, dict[str, Polynomial]]:
    """Checkpoint the solver state and compute the next iteration's sums in the same pass.

    Some sums depend on ``residual - step * response``, but the step size isn't known until
    ``curvature`` has been computed, so each sum is returned as a polynomial in the step size.
    """
    doc_freq, r, p, q = map(col, _SOLVER_COLUMNS)
    squared_residual = [r * r, -2 * r * q, q * q]
    coefficients = {
        "curvature": [p * q],
        "norm": squared_residual,
        "alignment": [term / diagonal for term in squared_residual],
        "uses": [doc_freq * p],
        "scaled_uses": [doc_freq * r / diagonal, -doc_freq * q / diagonal],
    }
    totals = [
        struct(*[coalesce(F.sum(term), lit(0.0)) for term in terms]).alias(name)
        for name, terms in coefficients.items()
    ]
    observation = Observation()
    stored = checkpoint.store(words.observe(observation, *totals))
    return stored, {
        name: Polynomial(list(values)) for name, values in observation.get.items()
    }
