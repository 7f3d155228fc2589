"""Corpus preprocessing pipeline: language filtering, quality filtering, near-deduplication and sequence packing.

Each stage takes the Spark session, the previous stage's output and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floatframe.llm import jaccard, language, quality, queries
from floatframe.llm.columns import is_held_out
from floatframe.workspace import new_temp_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, or where no language in the training labels covers half of the words.

    If there are no labels to train on, all documents are kept.
    """
    model = language.train_language_model(docs.filter(~is_held_out()))
    return language.filter_by_language_score(docs, model) if model.languages else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language."""
    return quality.filter_by_quality(docs, quality.build_reference_histograms(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return jaccard.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence."""
    return queries.pack_with_checksums(docs)


PIPELINE_STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. The result is empty if the input is empty or a stage drops every row.

    Each stage's output is written as Parquet under ``output`` (default: a new directory in ``spark.checkpoint.dir``)
    and read back by the next stage, so losing an executor recomputes at most part of one stage.
    """
    output_dir = output or new_temp_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
