"""Answer free-text questions in batch.

The parameter comes from the router, and the area from a gazetteer learned from the final filters of historical
searches. Explicit values in a question (a period, depths, coordinates, a float ID) are extracted directly. Questions
that ask for floats rather than readings are answered from the float summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    lit,
    max_by,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from floatframe.functions import phrases
from floatframe.functions.columns import (
    alias_columns,
    with_optimizer_barrier,
    map_lookup,
)
from floatframe.functions.geo import wrap_longitude
from floatframe.functions.text import format_template, fold_case, tokenize_words
from floatframe.operators.retrieval import (
    FLOAT_NOT_FOUND_REPLY,
    format_description,
    retrieve_floats,
)
from floatframe.operators.search import (
    BOUNDS,
    deduplicate_filters,
    aggregate_matches,
    compute_matches_by_float,
)
from floatframe.operators.skew import (
    LookupTable,
    repartition_across_cores,
    top_k_per_key,
)
from floatframe.operators.tagging import BOX_EDGES
from floatframe.schemas import PARAMETERS
from floatframe.workspace import materialize

MAX_PHRASE_WORDS = 3
# A phrase maps to an area if at least this fraction of its searches chose that area.
# The denominator is smoothed by adding one.
MIN_AGREEMENT = 0.6
# Degrees of latitude and longitude on each side of a point, and of latitude on each side of the equator.
POINT_MARGIN_DEGREES = (2.0, 5.0)
EQUATOR_MARGIN_DEGREES = 5.0
MAX_SOURCE_FLOATS = 3

RESULTS_TEMPLATE = "Found {readings} {parameter} readings from {floats} float(s), averaging {mean} {unit} ({min} to {max})."
NO_RESULTS_TEMPLATE = "No {parameter} readings match this question."
FILTERS_TEMPLATE = "Searched {limits}."
SUMMARIES_TEMPLATE = "From the float summaries: {sources}."
SOURCES_TEMPLATE = "The main sources: {sources}."


def _explode_phrases(
    searches: DataFrame, passthrough_column: str | Column
) -> DataFrame:
    """Return one row per search and distinct n-gram of up to MAX_PHRASE_WORDS words, excluding those with digits."""

    def build_ngrams(length: Column) -> Column:
        return transform(
            "words",
            lambda word, index: array_join(F.slice("words", index + 1, length), " "),
        )

    tokenized = repartition_across_cores(searches, "search_id").withColumn(
        "words", with_optimizer_barrier(tokenize_words(col("question")))
    )
    ngrams = array_distinct(
        flatten(transform(sequence(lit(1), lit(MAX_PHRASE_WORDS)), build_ngrams))
    )
    return tokenized.select(passthrough_column, explode(ngrams).alias("phrase")).filter(
        ~col("phrase").rlike(r"\d")
    )


def learn_gazetteer(train_df: DataFrame) -> DataFrame:
    """Return the phrases that consistently map to one ``area``, with their ``agreement`` score."""
    counts = (
        _explode_phrases(train_df, struct(*BOX_EDGES).alias("area"))
        .groupBy("phrase", "area")
        .count()
    )
    top_areas = counts.groupBy("phrase").agg(
        max_by("area", "count").alias("area"),
        (F.max("count") / (F.sum("count") + 1)).alias("agreement"),
    )
    has_bounds = coalesce(*[col("area")[edge] for edge in BOX_EDGES]).isNotNull()
    return top_areas.filter(has_bounds & (col("agreement") >= MIN_AGREEMENT))


def _box_struct(*edges: Column) -> Column:
    return struct(
        *[edge.cast("double").alias(name) for edge, name in zip(edges, BOX_EDGES)]
    )


def _resolve_area(gazetteer_area: Column) -> Column:
    """Resolve the bounding box by precedence: explicit coordinates, a gazetteer match, then an equator mention."""
    latitude, longitude = phrases.extract_coordinates("near|around|at")
    lat_margin, lon_margin = POINT_MARGIN_DEGREES
    point_box = _box_struct(
        latitude - lat_margin,
        latitude + lat_margin,
        wrap_longitude(longitude - lon_margin),
        wrap_longitude(longitude + lon_margin),
    )
    equator_box = _box_struct(
        *map(lit, (-EQUATOR_MARGIN_DEGREES, EQUATOR_MARGIN_DEGREES, None, None))
    )
    return coalesce(
        when(latitude.isNotNull(), point_box),
        gazetteer_area,
        when(phrases.found(r"(equator)\b").isNotNull(), equator_box),
    )


def to_search_requests(
    questions: DataFrame, gazetteer: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Convert questions with a ``predicted_type`` into rows in the ``search_requests`` format."""
    phrase_matches = LookupTable(gazetteer, ["phrase"]).join(
        _explode_phrases(questions, "search_id"), row_id=["search_id"]
    )
    areas = phrase_matches.groupBy("search_id").agg(
        F.max(struct("agreement", "area"))["area"].alias("area")
    )
    raw_float_id = phrases.extract_float_id()
    extracted_fields = (
        {"written": raw_float_id, "folded": fold_case(raw_float_id)}
        | phrases.extract_period_bounds()
        | phrases.extract_depth_range()
    )
    extracted_fields["data_type"] = coalesce(
        phrases.extract_parameter(), "predicted_type"
    )
    parsed = questions.withColumn(
        "said", with_optimizer_barrier(struct(*alias_columns(extracted_fields)))
    )
    flattened = parsed.select(
        "search_id", "question", "asked_at", "said.*"
    ).withColumns(phrases.period())
    # Match float IDs case-insensitively, unless the match would be ambiguous.
    canonical_ids = summaries.groupBy(fold_case(col("float_id")).alias("folded")).agg(
        when(count("*") == 1, F.min("float_id")).alias("known")
    )
    resolved = (
        LookupTable(canonical_ids, ["folded"])
        .join(flattened, "left", ["search_id"])
        .join(areas, "search_id", "left")
    )
    searches = resolved.withColumns(
        {"area": _resolve_area(col("area")), "float_id": coalesce("known", "written")}
    )
    return searches.select(
        "search_id",
        "data_type",
        "float_id",
        "area.*",
        *BOUNDS["measurement_date"],
        *BOUNDS["depth_meters"],
    )


def _describe_filters() -> Column:
    """Format every applied filter as text, so users can see which parts of their question were not parsed."""
    parts = [coalesce(concat(lit("float "), "asked_float"), lit("all floats"))]
    for label, (lower, upper) in zip(
        ("latitude", "longitude", "time", "depth in metres"), BOUNDS.values()
    ):
        lower_text = col(lower).cast("string")
        upper_text = col(upper).cast("string")
        range_text = concat_ws(
            " ", concat(lit("from "), lower_text), concat(lit("up to "), upper_text)
        )
        parts.append(
            concat(
                lit(f"{label} "),
                when(range_text == "", "unlimited").otherwise(range_text),
            )
        )
    return concat_ws(", ", *parts)


def answer_searches(
    searches: DataFrame, summaries: DataFrame, readings: DataFrame, positions: DataFrame
) -> DataFrame:
    """Run the searches, retrieve the summaries of the floats with the most matches, and format a ``reply``."""
    requests, filters = deduplicate_filters(searches)
    matches = materialize(
        compute_matches_by_float(filters, readings, positions, MAX_SOURCE_FLOATS)
    )
    float_matches = matches.dropna(subset="float_id")
    top_floats = top_k_per_key(
        float_matches, ["filter_id"], [desc("count"), "float_id"], MAX_SOURCE_FLOATS
    )
    sources = (
        LookupTable(
            summaries.select("float_id", format_description().alias("text")),
            ["float_id"],
        )
        .join(top_floats, row_id=["filter_id"])
        .groupBy("filter_id")
        .agg(
            sort_array(collect_list(struct("rank", "float_id", "text"))).alias(
                "sources"
            )
        )
    )
    filter_results = aggregate_matches(matches).join(sources, "filter_id", "left")
    search_results = LookupTable(filter_results, ["filter_id"]).join(
        requests, "left", ["search_id"]
    )

    fields = {
        **{name: col(name) for name in ("parameter", "readings", "floats")},
        **{stat: F.round(f"{stat}_value", 2) for stat in ("mean", "min", "max")},
        "unit": map_lookup(
            col("parameter"), {name: spec.unit for name, spec in PARAMETERS.items()}
        ),
        "sources": array_join("sources.text", "; "),
        "limits": _describe_filters(),
    }
    results_text = coalesce(
        format_template(RESULTS_TEMPLATE, **fields),
        format_template(NO_RESULTS_TEMPLATE, **fields),
    )
    return search_results.select(
        *searches.columns,
        *(zeroifnull(name).alias(name) for name in ("readings", "floats")),
        "min_value",
        "max_value",
        "mean_value",
        coalesce("sources.float_id", array()).alias("source_floats"),
        concat_ws(
            " ",
            format_template(FILTERS_TEMPLATE, **fields),
            results_text,
            format_template(SOURCES_TEMPLATE, **fields),
        ).alias("reply"),
    )


def answer_float_questions(questions: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return ``source_floats`` and ``reply`` for questions about nearest or similar floats, or a float's location."""
    source = when(
        col("rank") > 0, struct("rank", "float_id", format_description().alias("text"))
    )
    grouped = retrieve_floats(questions, summaries, "search_id").groupBy("search_id")
    sources = grouped.agg(sort_array(collect_list(source)).alias("sources"))
    reply = when(
        size("sources") > 0,
        format_template(SUMMARIES_TEMPLATE, sources=array_join("sources.text", "; ")),
    )
    answer_columns = {
        "source_floats": col("sources.float_id"),
        "reply": reply.otherwise(FLOAT_NOT_FOUND_REPLY),
    }
    return sources.select(
        "search_id", size("sources").alias("floats"), *alias_columns(answer_columns)
    )


def evaluate(searches: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute the exact-match accuracy of each inferred filter component against the user's final filter."""
    components = {
        "parameter": ["data_type"],
        "float": [nullif("float_id", lit(""))],
        "area": BOX_EDGES,
        "start": ["start_date"],
        "end": ["end_date"],
        "depths": BOUNDS["depth_meters"],
    }

    def select_filter_struct(df: DataFrame, alias: str) -> DataFrame:
        fields = [struct(*columns).alias(name) for name, columns in components.items()]
        return df.select("search_id", struct(*fields).alias(alias))

    joined = select_filter_struct(searches, "inferred").join(
        select_filter_struct(ground_truth, "settled"), "search_id"
    )
    accuracies = [
        avg((col("inferred")[name] == col("settled")[name]).cast("int")).alias(name)
        for name in components
    ]
    return joined.agg(count("*").alias("questions"), *accuracies)
