"""Classify free-text questions by the parameter they ask for."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    avg,
    col,
    concat,
    count,
    explode,
    flatten,
    greatest,
    length,
    lit,
    sequence,
    substring,
    transform,
)

from floatframe.functions.text import tokenize_words
from floatframe.models.common import load_model, save_model
from floatframe.schemas import PARAMETERS
from floatframe.workspace import materialize

HASH_BUCKETS = 2**15
CHAR_NGRAM_SIZE = 4


def is_labelled() -> Column:
    return col("data_type").isNotNull() & col("data_type").isin(*PARAMETERS)


def _with_features(df: DataFrame) -> DataFrame:
    """Add hashed character n-gram features, which tolerate misspellings and similar words in other languages."""

    def build_char_ngrams(word: Column) -> Column:
        starts = sequence(lit(1), greatest(length(word) + 3 - CHAR_NGRAM_SIZE, lit(1)))
        return transform(
            starts,
            lambda start: substring(
                concat(lit("<"), word, lit(">")), start, CHAR_NGRAM_SIZE
            ),
        )

    terms = flatten(
        transform(array_distinct(tokenize_words(col("question"))), build_char_ngrams)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms)).drop("terms")


def train(train_df: DataFrame, model_dir: str) -> None:
    """Fit and save the router. Each parameter name is added as an example, so every class has at least one."""
    class_names = lit(list(PARAMETERS))
    seed_examples = train_df.sparkSession.range(1, numPartitions=1).select(
        explode(class_names).alias("question")
    )
    normalised_question = array_join(tokenize_words(col("question")), " ").alias(
        "question"
    )
    examples = train_df.filter(is_labelled() & col("question").isNotNull()).select(
        normalised_question, "data_type"
    )
    counts = (
        examples.union(seed_examples.select("question", "question"))
        .groupBy("question", "data_type")
        .count()
    )
    label = (
        (array_position(class_names, col("data_type")) - 1)
        .cast("double")
        .alias("label")
    )
    # Disable standardization so that rare n-grams, which are prone to overfitting, are penalised the most.
    estimator = LogisticRegression(
        weightCol="count", regParam=0.01, standardization=False, maxIter=30, tol=1e-4
    )
    model = estimator.fit(
        materialize(_with_features(counts).select("features", label, "count"))
    )
    save_model(train_df.sparkSession, model_dir, model)


def predict(questions: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved router's ``predicted_type`` to rows that have a ``question``."""
    model, _ = load_model(questions.sparkSession, model_dir, LogisticRegressionModel)
    predicted_type = lit(list(PARAMETERS))[col("prediction").cast("int")]
    return model.transform(_with_features(questions)).select(
        *questions.columns, predicted_type.alias("predicted_type")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    is_correct = (col("predicted_type") == col("data_type")).cast("int")
    return predictions.filter(is_labelled()).agg(
        count("*").alias("questions"), avg(is_correct).alias("share_right")
    )
