"""Model training and batch inference jobs."""

from pyspark.sql import DataFrame, SparkSession

from reeltide.models.film_models import AUDIENCE_TASK, LATER_RATING_TASK
from reeltide.models.review_models import RATING_TASK, SENTIMENT_TASK
from reeltide.models.supervised import (
    PredictionTask,
    get_convergence_info,
    get_training_rows,
)
from reeltide.plans.result import JobResult, finish_job
from reeltide.sources.outputs import require_no_path_overlap, write_table
from reeltide.sources.scratch import materialize
from reeltide.sources.tables import read_table, table_paths

# Maps each prediction target to its task and the input tables used to build its examples.
TARGETS = {
    "sentiment": (SENTIMENT_TASK, ["labelled_reviews"]),
    "rating": (RATING_TASK, ["labelled_reviews"]),
    "audience": (AUDIENCE_TASK, ["labelled_reviews", "film_catalog"]),
    "later-rating": (LATER_RATING_TASK, ["labelled_reviews", "film_catalog"]),
}


def train(
    spark: SparkSession, *, target: str, data_dir: str, model: str, iterations: int = 0
) -> JobResult:
    """Learn to predict sentiment, rating, audience or later-rating, and save the model.

    The report sets the model's result on the later, unseen examples beside a baseline's, and says
    whether the fit converged. ``iterations``, unless 0, replaces the model's own limit on steps.
    """
    task, examples_df = _load_task_examples(spark, target, data_dir)
    examples_df = materialize(examples_df)
    fitted_model = task.fit(
        get_training_rows(examples_df),
        **({"iterations": iterations} if iterations else {}),
    )
    fitted_model.save(model)
    predictions_df = fitted_model.transform(examples_df)
    report = {**task.evaluate(predictions_df), **get_convergence_info(fitted_model)}
    return finish_job(f"train {target}", task.present(predictions_df), **report)


def predict(
    spark: SparkSession, *, target: str, data_dir: str, model: str, output: str
) -> JobResult:
    """Apply a model saved by ``train`` to the tables in ``data_dir`` and write the predictions."""
    require_no_path_overlap(spark, output, *table_paths(data_dir))
    task, examples_df = _load_task_examples(spark, target, data_dir)
    predictions_table = write_table(
        task.present(task.load(model).transform(examples_df)), output
    )
    return finish_job(
        f"predict {target}", predictions_table.rows, written=predictions_table.size
    )


def _load_task_examples(
    spark: SparkSession, target: str, data_dir: str
) -> tuple[PredictionTask, DataFrame]:
    if target not in TARGETS:
        raise ValueError(f"can't predict {target!r}; choose one of {list(TARGETS)}")
    task, table_names = TARGETS[target]
    return task, task.examples(
        *[read_table(spark, data_dir, name) for name in table_names]
    )
