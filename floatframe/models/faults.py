"""Predict the probability that a reading is a sensor fault, using historical quality flags as labels."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log,
    rint,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from floatframe.functions.columns import map_lookup
from floatframe.models.common import (
    feature_vector,
    linear_prediction,
    load_model,
    clamp_to_physical_range,
    save_model,
)
from floatframe.operators.skew import LookupTable
from floatframe.schemas import PARAMETERS
from floatframe.workspace import materialize

BAD_FLAGS, SOUND_FLAGS = (3, 4), (1, 2)
# Number of score bins used to compute the area under the ROC curve.
SCORE_LEVELS = 100_000
_FEATURE_COLUMNS = ["parameter", "departure", "scatter"]


def build_fault_examples(readings: DataFrame) -> DataFrame:
    """Build each reading's ``is_bad`` label and leave-one-out features, grouped by float, depth layer and parameter.

    ``departure`` is the reading's distance from the mean of the others in its group, and ``scatter`` is their standard
    deviation. Both are log-transformed, rounded to one decimal, and null if the group is too small. Neither depends
    on quality flags.
    """
    group_keys = ["float_id", "layer", "parameter"]
    flag = col("quality_flag")
    value = col("value")
    labelled = readings.withColumns(
        {
            "value": map_lookup(
                col("parameter"),
                {name: clamp_to_physical_range(value, name) for name in PARAMETERS},
            ),
            # Layers widen with depth because deep water is more uniform: 5 m at the surface, 250 m at 1000 m.
            "layer": floor(4 * log(greatest("depth_meters", lit(0.0)) + 20) + 0.5),
            "is_bad": when(flag.isin(*BAD_FLAGS), True).when(
                flag.isin(*SOUND_FLAGS), False
            ),
        }
    )
    moments = [
        count("*").alias("count"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
    ]
    joined = LookupTable(
        labelled.groupBy(*group_keys).agg(*moments), group_keys, counted_in="count"
    ).join(labelled)

    # Use the leave-one-out mean and variance so that a spike cannot mask itself by distorting its group's statistics.
    correction = col("count") / (col("count") - 1)
    residual = value - col("mean")
    raw_features = {
        "departure": F.abs(residual) * correction,
        "scatter": sqrt(
            F.abs(
                correction
                * (col("variance") - residual * residual / (col("count") - 1))
            )
        ),
    }
    has_min_samples = col("count") > 2
    log_features = {
        name: when(has_min_samples, rint(10 * log(feature + 0.01)) / 10)
        for name, feature in raw_features.items()
    }
    return joined.withColumns(log_features).select(
        "id", "measurement_date", "is_bad", *_FEATURE_COLUMNS
    )


def _features() -> list[Column]:
    """Build interaction features that give each parameter its own coefficients, since their units differ."""
    base_features = [
        col("departure").isNotNull().cast("int"),
        zeroifnull("departure"),
        zeroifnull("scatter"),
    ]
    return [
        (col("parameter") == name).cast("int") * feature
        for name in PARAMETERS
        for feature in base_features
    ]


def train(train_df: DataFrame, model_dir: str) -> None:
    """Fit and save a logistic regression on count-weighted distinct examples, so iterations never rescan readings."""
    counts = (
        train_df.dropna(subset="is_bad").groupBy(*_FEATURE_COLUMNS, "is_bad").count()
    )
    # There are only about 20,000 possible feature combinations. Summing in a fixed order makes the fit deterministic.
    sorted_counts = materialize(
        counts.repartition(1).sortWithinPartitions(*counts.columns)
    )
    model = None
    if sorted_counts.select("is_bad").distinct().count() == 2:
        label = col("is_bad").cast("double").alias("label")
        examples = sorted_counts.select(
            feature_vector(_features()).alias("features"), label, "count"
        )
        model = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
        ).fit(examples)
    save_model(train_df.sparkSession, model_dir, model)


def predict(df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's fault probability as ``score``, or 0.5 if no model could be trained."""
    model, _ = load_model(df.sparkSession, model_dir, LogisticRegressionModel)
    return df.withColumn(
        "score", 1 / (1 + exp(-zeroifnull(linear_prediction(model, _features()))))
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC per parameter and overall (null ``parameter``). Ties count as half."""
    labelled = predictions.dropna(subset="is_bad").withColumn(
        "level", floor(col("score") * SCORE_LEVELS)
    )
    histogram = labelled.groupingSets(
        [["parameter", "level"], ["level"]], "parameter", "level"
    ).agg(
        count_if("is_bad").cast("double").alias("bad"),
        count_if(~col("is_bad")).cast("double").alias("sound"),
    )
    negatives_below = (
        F.sum("sound").over(Window.partitionBy("parameter").orderBy("level"))
        - col("sound") / 2
    )
    return (
        histogram.withColumn("wins", col("bad") * negatives_below)
        .groupBy("parameter")
        .agg(
            F.sum("bad").cast("long").alias("bad_readings"),
            F.sum("sound").cast("long").alias("sound_readings"),
            try_divide(F.sum("wins"), F.sum("bad") * F.sum("sound")).alias(
                "area_under_curve"
            ),
        )
    )
