"""Similarity search jobs for floats and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floatframe.operators.fleet import build_float_summaries
from floatframe.operators.retrieval import retrieve_floats, with_reply
from floatframe.operators.similarity import find_similar_embeddings, find_similar_floats
from floatframe.sources.store import Store
from floatframe.workspace import materialize


def similar_floats(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each requested float by profile similarity."""
    store = Store(spark, data_dir)
    return find_similar_floats(
        build_float_summaries(store.positions(), store.readings()),
        store.table("search_requests"),
        k,
    )


def approx_similar_floats(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of every float by profile similarity."""
    store = Store(spark, data_dir)
    return find_similar_floats(
        build_float_summaries(store.positions(), store.readings()), k=k, exact=False
    )


def similar_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each caller-supplied embedding by cosine similarity."""
    return find_similar_embeddings(Store(spark, data_dir).table("embeddings"), k)


def answer_float_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer chat questions about the floats nearest to a point, similar floats or a float's location."""
    store = Store(spark, data_dir)
    float_summaries = materialize(
        build_float_summaries(store.positions(), store.readings())
    )
    return with_reply(
        retrieve_floats(store.table("chat_questions"), float_summaries, "question_id")
    )
