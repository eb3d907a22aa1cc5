"""Shared model utilities: time-based splits, training, persistence, prediction and evaluation.

Examples are rows with ``features``, ``target`` and ``data_split`` columns. Features are hashed to a
fixed size, so models don't grow with the data and saved models are compatible with any later input.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, stddev_pop, when

TRAIN = "train"
TEST = "test"


@dataclass(frozen=True)
class PredictionTask:
    """The steps of a supervised prediction task.

    ``examples`` builds examples from the input tables. ``fit`` trains a model on the training
    split, limited to ``iterations`` if given. ``present`` formats the predictions for output, and
    ``evaluate`` computes test metrics from them.
    """

    examples: Callable[..., DataFrame]
    fit: Callable[..., Model]
    load: Callable[[str], Model]
    present: Callable[[DataFrame], DataFrame]
    evaluate: Callable[[DataFrame], dict]


def split_by_time(
    timestamp: Column, test_start_date: str, null_target_split: str
) -> Column:
    """Assign rows before ``test_start_date`` to ``train`` and the rest to ``test``.

    Null timestamps go to ``test``. Rows with a null target always go to ``null_target_split``.
    """
    return (
        when(col("target").isNull(), null_target_split)
        .when(timestamp.cast("date") < lit(test_start_date).cast("date"), TRAIN)
        .otherwise(TEST)
    )


def get_training_rows(examples: DataFrame) -> DataFrame:
    """Return the features and target of the training split."""
    return examples.filter(col("data_split") == TRAIN).select("features", "target")


def fit_ridge(
    training: DataFrame, penalty: float, default: float, iterations: int = 30
) -> LinearRegressionModel:
    """Fit a ridge regression with L2 ``penalty``. With no training data it predicts ``default``."""
    num_rows, target_stddev = training.select(count("*"), stddev_pop("target")).first()
    if not num_rows:
        training = make_placeholder_examples(training, [default])
    # Spark averages the loss over rows and divides the penalty by the target's standard deviation.
    reg_param = penalty * target_stddev / num_rows if target_stddev else 1.0
    ridge = LinearRegression(
        labelCol="target",
        regParam=reg_param,
        standardization=False,
        maxIter=iterations,
        tol=1e-4,
    )
    return ridge.fit(training)


def get_convergence_info(model: Model) -> dict:
    """Return the number of ``iterations`` and whether the fit ``converged`` before the limit."""
    iterations = model.summary.totalIterations
    return {"iterations": iterations, "converged": iterations < model.getMaxIter()}


def make_placeholder_examples(
    template: DataFrame, targets: Iterable[float]
) -> DataFrame:
    """Create one example with an all-zero feature vector for each target."""
    num_features = template.schema["features"].metadata["ml_attr"]["num_attrs"]
    rows = [(SparseVector(num_features, {}), float(target)) for target in targets]
    return template.sparkSession.createDataFrame(rows, template.schema)


def regression_error(predicted: DataFrame) -> dict:
    """Compute test RMSE for the model and for a baseline that predicts the training mean."""
    train_mean = get_training_rows(predicted).select(avg("target")).scalar()
    errors = predicted.filter(col("data_split") == TEST).select(
        (col("prediction") - col("target")).alias("test_rmse"),
        (train_mean - col("target")).alias("baseline_rmse"),
    )
    rmse_aggs = [sqrt(avg(F.pow(name, 2))).alias(name) for name in errors.columns]
    return errors.select(count("*").alias("test_rows"), *rmse_aggs).first().asDict()
