"""Monthly walk-forward backtest of how well early reviews predict three-week admissions.

Each month and horizon has its own ridge regression, but all are fitted in a single pass. Spark sums
the films' cross products, grouped by the first month in which their audience was known, so each
month's model needs only the cumulative sums. A second pass computes the errors.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    count,
    date_add,
    inline,
    last_day,
    lit,
    log1p,
    sqrt,
    struct,
    trunc,
    unix_date,
    zeroifnull,
)

from reeltide.films.features import release_features
from reeltide.reviews.typed import filter_titled
from reeltide.sources.scratch import materialize

# Maps each horizon to the release period whose features it may use.
HORIZONS = {
    "no_reviews": None,
    "before_release": "before_release",
    "one_week": "one_week_after_release",
    "two_week": "two_week_after_release",
}

_TARGET_DELAY_DAYS = 21
_NUM_FEATURES = 6
_MODEL_STRUCT = pa.struct(
    {
        "horizon": pa.string(),
        "test_month": pa.date32(),
        "train_films": pa.int64(),
        "train_mean": pa.float64(),
        "weights": pa.list_(pa.float64()),
    }
)


def backtest_horizons(
    reviews: DataFrame,
    catalog: DataFrame,
    min_train_films: int = 10,
    penalty: float = 1.0,
) -> DataFrame:
    """Compute RMSE per horizon and release month, training on films with a known audience by then.

    Errors are measured on log audience, alongside a baseline that predicts the training mean.
    Titles with multiple catalog entries are excluded because their reviews are pooled.
    """
    examples = materialize(_build_examples(reviews, catalog))
    inputs, target = F.col("inputs"), F.col("target")
    columns = [*(inputs[i] for i in range(_NUM_FEATURES)), target]
    products = array(
        *[F.sum(inputs[i] * col) for i in range(_NUM_FEATURES) for col in columns]
    )
    # Safe to collect: each release month has at most two distinct known_from values.
    sums = examples.groupBy("horizon", "test_month", "known_from").agg(
        products.alias("products")
    )
    fitted = pa.array(
        list(_fit_monthly_models(sums.collect(), min_train_films, penalty)),
        _MODEL_STRUCT,
    )
    models = reviews.sparkSession.createDataFrame(pa.Table.from_struct_array(fitted))

    def rmse(prediction: Column) -> Column:
        return sqrt(avg(F.pow(prediction - target, 2)))

    return (
        examples.join(broadcast(models), ["horizon", "test_month"])
        .groupBy("horizon", "test_month", "train_films")
        .agg(
            count("*").alias("test_films"),
            rmse(
                sum(inputs[i] * F.col("weights")[i] for i in range(_NUM_FEATURES))
            ).alias("rmse"),
            rmse(F.col("train_mean")).alias("baseline_rmse"),
        )
    )


def _build_examples(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    aggs = [
        F.min(name).alias(name)
        for name in ("release_date", "screens", "audience_3weeks")
    ]
    listings = (
        filter_titled(catalog)
        .groupBy("movie_title")
        .agg(*aggs, count("*").alias("listings"))
    )
    films = release_features(reviews, listings.filter("listings = 1")).filter(
        "release_date IS NOT NULL AND screens >= 0 AND audience_3weeks >= 0"
    )
    horizons = [
        struct(lit(name).alias("horizon"), _feature_vector(period).alias("inputs"))
        for name, period in HORIZONS.items()
    ]
    target_window_end = date_add("release_date", _TARGET_DELAY_DAYS - 1)
    return films.select(
        trunc("release_date", "month").alias("test_month"),
        (unix_date(last_day(target_window_end)) + 1).alias("known_from"),
        log1p("audience_3weeks").alias("target"),
        inline(array(*horizons)),
    )


def _feature_vector(period: str | None) -> Column:
    """Build an array of intercept, log screens and two review features with null indicators.

    If ``period`` is None, the review features and their indicators are all zero.
    """
    inputs = [lit(1.0), log1p("screens")]
    for metric in ("rating", "positive_ratio"):
        feature = F.col(f"{metric}_{period}") if period else lit(0.0)
        inputs += [zeroifnull(feature), feature.isNull().cast("double")]
    return array(*inputs)


def _fit_monthly_models(
    sums: list[Row], min_train_films: int, penalty: float
) -> Iterator[tuple]:
    penalty_matrix = np.diag([0.0, *[penalty] * (_NUM_FEATURES - 1)])
    for horizon in HORIZONS:
        horizon_rows = [row for row in sums if row.horizon == horizon]
        pending = sorted(horizon_rows, key=lambda row: row.known_from, reverse=True)
        total = np.zeros((_NUM_FEATURES, _NUM_FEATURES + 1))
        for month in sorted({row.test_month for row in horizon_rows}):
            while pending and pending[-1].known_from <= (month - date(1970, 1, 1)).days:
                total += np.reshape(pending.pop().products, total.shape)
            if (num_films := round(total[0, 0])) >= max(min_train_films, 1):
                weights = _solve_normal_equations(
                    total[:, :-1] + penalty_matrix, total[:, -1]
                )
                yield horizon, month, num_films, total[0, -1] / num_films, weights


def _solve_normal_equations(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve the normal equations, scaled to a unit diagonal for stability with extreme ratings."""
    if not np.isfinite(gram).all():
        return np.full(len(gram), np.nan)
    scale = np.sqrt(np.diag(gram))
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), moments / scale, rcond=None)[0]
        / scale
    )
