"""Machine learning jobs, trained on historical data and evaluated on a time-based holdout set.

Each job saves its model under ``output/model``, predicts with the reloaded model, and publishes its holdout
metrics under ``output/evaluation``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from floatframe.functions.phrases import extract_intent
from floatframe.functions.times import timestamp_literal
from floatframe.models import drift, faults, oxygen, questions, routing, seasonal
from floatframe.models import water_masses as clustering
from floatframe.operators.fleet import build_float_summaries
from floatframe.operators.unions import union_all
from floatframe.plans.common import resolve_output_folder
from floatframe.schemas import DIVE_KEY, LEVEL_KEY, PARAMETERS
from floatframe.sources.editions import publish_table
from floatframe.sources.store import Store
from floatframe.workspace import run_concurrently, materialize

# Models are trained on rows dated before these cutoffs.
MEASUREMENT_CUTOFF = dt.date(2023, 2, 1)
QUESTION_CUTOFF = dt.date(2023, 5, 22)


def _is_before_cutoff(cutoff: dt.date, time_column: str = "measurement_date") -> Column:
    return col(time_column).isNotNull() & (col(time_column) < timestamp_literal(cutoff))


def seasonal_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: dt.date = MEASUREMENT_CUTOFF,
) -> DataFrame:
    """Model surface values by location and season, and forecast months ahead with a 90% prediction interval."""
    store = Store(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    observations = materialize(
        seasonal.select_surface_observations(store.readings(), store.positions())
    )

    def train_and_forecast(parameter: str) -> DataFrame:
        seasonal.train(
            observations.filter(_is_before_cutoff(cutoff)),
            parameter,
            f"{output_dir}/model/{parameter}",
        )
        return seasonal.predict(
            observations.filter(~_is_before_cutoff(cutoff)),
            parameter,
            f"{output_dir}/model/{parameter}",
        )

    predictions = union_all(run_concurrently(spark, train_and_forecast, PARAMETERS))
    publish_table(seasonal.evaluate(predictions), f"{output_dir}/evaluation")
    actual = col("value").alias("actual")
    return predictions.select(
        "parameter", "id", "measurement_date", actual, "predicted", "lower", "upper"
    )


def learned_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: dt.date = MEASUREMENT_CUTOFF,
) -> DataFrame:
    """Train a drift model on historical trajectories and predict where each float will surface next."""
    output_dir = resolve_output_folder(spark, output)
    examples = materialize(
        drift.build_dive_examples(Store(spark, data_dir).positions())
    )
    drift.train(examples.filter(_is_before_cutoff(cutoff)), f"{output_dir}/model")
    predictions = drift.predict(
        examples.filter(~_is_before_cutoff(cutoff)), f"{output_dir}/model"
    )
    publish_table(drift.evaluate(predictions), f"{output_dir}/evaluation")
    return predictions.select(
        "id",
        *DIVE_KEY,
        "latitude",
        "longitude",
        "predicted_latitude",
        "predicted_longitude",
    )


def estimate_oxygen(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: dt.date = MEASUREMENT_CUTOFF,
) -> DataFrame:
    """Train a model on temperature, salinity and depth, and predict dissolved oxygen at every level."""
    output_dir = resolve_output_folder(spark, output)
    examples = materialize(
        oxygen.build_oxygen_examples(Store(spark, data_dir).readings())
    )
    oxygen.train(examples.filter(_is_before_cutoff(cutoff)), f"{output_dir}/model")
    predictions = oxygen.predict(examples, f"{output_dir}/model")
    publish_table(
        oxygen.evaluate(predictions.filter(~_is_before_cutoff(cutoff))),
        f"{output_dir}/evaluation",
    )
    return predictions.select(*LEVEL_KEY, "measured_oxygen", "predicted_oxygen")


def score_bad_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: dt.date = MEASUREMENT_CUTOFF,
) -> DataFrame:
    """Train a fault classifier using quality flags as labels, and score the holdout readings."""
    output_dir = resolve_output_folder(spark, output)
    examples = faults.build_fault_examples(Store(spark, data_dir).readings())
    faults.train(examples.filter(_is_before_cutoff(cutoff)), f"{output_dir}/model")
    predictions = faults.predict(
        examples.filter(~_is_before_cutoff(cutoff)), f"{output_dir}/model"
    )
    scores = materialize(predictions.select("parameter", "id", "is_bad", "score"))
    publish_table(faults.evaluate(scores), f"{output_dir}/evaluation")
    return scores


def water_masses(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 6
) -> DataFrame:
    """Cluster measured levels into ``k`` water masses by temperature and salinity."""
    output_dir = resolve_output_folder(spark, output)
    paired_readings = materialize(
        clustering.pair_temperature_salinity(Store(spark, data_dir).readings())
    )
    clustering.train(paired_readings, f"{output_dir}/model", k)
    return clustering.predict(paired_readings, f"{output_dir}/model")


def route_questions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: dt.date = QUESTION_CUTOFF,
) -> DataFrame:
    """Train on labelled historical searches and predict the requested parameter for all other free-text questions."""
    output_dir = resolve_output_folder(spark, output)
    requests = Store(spark, data_dir).table("search_requests").dropna(subset="question")
    is_training_example = routing.is_labelled() & _is_before_cutoff(cutoff, "asked_at")
    routing.train(requests.filter(is_training_example), f"{output_dir}/model")
    predictions = routing.predict(
        requests.filter(~is_training_example), f"{output_dir}/model"
    )
    publish_table(routing.evaluate(predictions), f"{output_dir}/evaluation")
    return predictions.select("search_id", "data_type", "predicted_type")


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: dt.date = QUESTION_CUTOFF,
) -> DataFrame:
    """Answer each free-text question using only its text: retrieve floats or run a search, then format a response."""
    store = Store(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    requests = store.table("search_requests").dropna(subset="question")
    training_requests = requests.filter(_is_before_cutoff(cutoff, "asked_at"))
    setup_tasks = [
        lambda: routing.train(training_requests, f"{output_dir}/model/router"),
        lambda: publish_table(
            questions.learn_gazetteer(training_requests),
            f"{output_dir}/model/gazetteer",
        ),
        lambda: materialize(build_float_summaries(store.positions(), store.readings())),
    ]
    _, gazetteer, float_summaries = run_concurrently(
        spark, lambda task: task(), setup_tasks
    )
    measurement_questions = requests.filter(extract_intent()["intent"].isNull()).select(
        "search_id", "question", "asked_at"
    )
    routed_questions = routing.predict(
        measurement_questions, f"{output_dir}/model/router"
    )
    searches = materialize(
        questions.to_search_requests(routed_questions, gazetteer, float_summaries)
    )
    publish_table(
        questions.evaluate(
            searches, requests.filter(~_is_before_cutoff(cutoff, "asked_at"))
        ),
        f"{output_dir}/evaluation",
    )
    search_answers = questions.answer_searches(
        searches, float_summaries, store.readings(), store.positions()
    )
    return union_all(
        [search_answers, questions.answer_float_questions(requests, float_summaries)]
    )
