"""Answer nearest-float, similarity and location questions from float summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, col, concat, greatest, lit, log, when

from floatframe.functions.columns import alias_columns
from floatframe.functions.phrases import extract_intent
from floatframe.functions.text import format_template
from floatframe.operators.proximity import POINT, nearest
from floatframe.operators.similarity import find_similar_floats
from floatframe.operators.skew import LookupTable
from floatframe.operators.unions import union_all
from floatframe.workspace import run_concurrently, materialize

# Questions are batched by requested result count, rounded up to a power of this base, so that one large request
# does not slow down the search for all the others.
TIER_BASE = 64
DETAIL_COLUMNS = (
    "latitude",
    "longitude",
    "last_date",
    "ocean_region",
    "status",
    "reports",
)
DESCRIPTION_TEMPLATE = (
    "{float_id} ({reports} reports, last seen {last_date} at {latitude}, {longitude})"
)
FLOAT_NOT_FOUND_REPLY = "No such float was found."
_QUERY_KEYS = ["intent", "tier", "subject", *POINT]


def format_description() -> Column:
    """Format a float summary as a human-readable description."""
    fields = {
        name: col(name) for name in ("float_id", "reports", "latitude", "longitude")
    }
    return format_template(
        DESCRIPTION_TEMPLATE, last_date=col("last_date").cast("date"), **fields
    )


def retrieve_floats(questions: DataFrame, summaries: DataFrame, key: str) -> DataFrame:
    """Return one row per match, with ``rank``, ``distance`` and DETAIL_COLUMNS, for each ``question`` about floats.

    A question with no matches gets one row of rank 0. Identical queries are searched once. ``key`` is the column that
    uniquely identifies a question, and ``summaries`` should be materialized.
    """
    intents = questions.select(key, *alias_columns(extract_intent())).dropna(
        subset="intent"
    )
    tier = ceil(log(float(TIER_BASE), greatest("wanted", lit(2))))
    queries = materialize(
        intents.withColumn("tier", when(col("intent") != "where", tier))
    )

    def search_batch(intent: str, tier: int, k: int) -> DataFrame:
        batch_queries = queries.filter(
            (col("intent") == intent) & (col("tier") == tier)
        )
        if intent == "nearest":
            matches = nearest(
                batch_queries,
                summaries.select("float_id", "latitude", "longitude"),
                k,
                "float_id",
            )
            matches = matches.select(
                *POINT, "rank", "float_id", col("distance_km").alias("distance")
            )
        else:
            matches = find_similar_floats(
                summaries, batch_queries.select(col("subject").alias("float_id")), k
            )
            matches = matches.toDF("subject", "rank", "float_id", "distance")
        return matches.withColumns({"intent": lit(intent), "tier": lit(tier)})

    batches = (
        queries.filter("tier IS NOT NULL AND wanted > 0")
        .groupBy("intent", "tier")
        .max("wanted")
        .collect()
    )
    id_lookups = queries.filter("intent = 'where'").select(*_QUERY_KEYS).distinct()
    id_lookups = id_lookups.withColumns(
        {
            "rank": lit(1),
            "float_id": col("subject"),
            "distance": lit(None).cast("double"),
        }
    )
    results = union_all(
        [
            id_lookups,
            *run_concurrently(
                questions.sparkSession, lambda batch: search_batch(*batch), batches
            ),
        ]
    )
    enriched = LookupTable(
        summaries.select("float_id", *DETAIL_COLUMNS), ["float_id"]
    ).join(results, row_id=_QUERY_KEYS)
    candidates = LookupTable(enriched, _QUERY_KEYS).join(
        queries, row_id=[key], weight=TIER_BASE
    )
    retrieved = candidates.filter("intent = 'where' OR rank <= wanted").drop(
        *_QUERY_KEYS, "wanted"
    )
    answers = (
        queries.select(key, "intent").join(retrieved, key, "left").fillna({"rank": 0})
    )
    return answers.select(
        key, "rank", "intent", "float_id", "distance", *DETAIL_COLUMNS
    )


def with_reply(retrieved: DataFrame) -> DataFrame:
    sentence = concat(lit("Float "), format_description(), lit("."))
    return retrieved.withColumn("reply", coalesce(sentence, lit(FLOAT_NOT_FOUND_REPLY)))
