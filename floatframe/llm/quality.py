"""Document quality filters based on repetition counts and distance from per-language reference histograms.

Uses only built-in Spark functions. Scoring documents does not require a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log2,
    lower,
    min_by,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from floatframe.llm.columns import (
    UNDETERMINED_LANGUAGE,
    select_with_barrier,
    text_or_empty,
)
from floatframe.operators.skew import LookupTable, top_k_per_key
from floatframe.workspace import materialize

SYMBOLS = "#*$%&|<>"
# Character classes: non-uppercase letters, whitespace, uppercase letters, digits and sentence punctuation, plus a
# final catch-all class.
PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
BLANKS = " \t\n\x0b\x0c\r"
RARE_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:'"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}""",
)
# Common words are a language's most frequent short words. These limits bound the size of the broadcast references.
MAX_LANGUAGES = 1000
COMMON_WORDS = 24
SHORT_WORD_LENGTH = 4
# Document weights are integers so that reference sums are exact in any order. A duplicate cluster's total weight is
# capped at 0.1% of its language's text, or at the weight of one document if that is larger.
FULL_WEIGHT, MAX_FAMILY_SHARE = 1000, 0.001
# Minimum sentence size used for cluster keys, and the ratio between size buckets. Cluster members share a size bucket.
SENTENCE_BYTES, SIZE_STEP = 32, 1.05
# Up to this many repeated trigrams, a linear search is faster than sorting positions.
SMALL_REPEAT_THRESHOLD = 64
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityThresholds(NamedTuple):
    """Quality filter thresholds. Distances are base-2 Jensen-Shannon distances, from 0 (identical) to 1 (disjoint)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.28
    max_word_distance: float = 0.35
    # Minimum sample sizes. Smaller histograms are too noisy to score or to use as a reference.
    guard_characters: int = 200
    guard_words: int = 80
    guard_reference_words: int = 2000


def jensen_shannon_distance(
    counts: Column, total: Column, other_counts: Column, other_total: Column
) -> Column:
    """Compute the Jensen-Shannon distance between two histograms with the same bins. Both totals must be positive."""

    def bin_divergence(count: Column, other_count: Column) -> Column:
        p, q = count / total, other_count / other_total
        return (
            sum(
                when(prob > 0, prob * log2(2 * prob / (p + q))).otherwise(0)
                for prob in (p, q)
            )
            / 2
        )

    terms = zip_with(counts, other_counts, bin_divergence)
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def _sum_counts(counts: str | Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def _with_histograms(df: DataFrame) -> DataFrame:
    """Add ``words``, ``short_words``, the character class histogram ``own_classes`` and related counts for ``text``."""
    text, words, rare_chars, word_chars = map(
        col, ("text", "words", "unusual", "word_chars")
    )
    # Strip most characters with a cheap ASCII regex first so the Unicode category regexes have less to scan.
    remainder = regexp_replace(text, f"[{string.ascii_lowercase}{BLANKS}]+", "")
    derived_columns = {
        "words": array_remove(split(text, r"\s+"), ""),
        "unusual": regexp_replace(remainder, f"[{PLAIN_LETTERS}]+", ""),
    }
    rare_counts = [
        length(regexp_replace(rare_chars, f"[^{char_class}]+", ""))
        for char_class in RARE_CHAR_CLASSES
    ]
    counts_df = select_with_barrier(
        select_with_barrier(df, *df.columns, **derived_columns),
        *df.columns,
        *derived_columns,
        n_words=F.size(words).cast("long"),
        word_chars=length(concat_ws("", words)).cast("long"),
        short_words=F.filter(words, lambda word: length(word) <= SHORT_WORD_LENGTH),
        rarer=array(*rare_counts).cast("array<long>"),
    )
    common_counts = array(word_chars - length(rare_chars), length(text) - word_chars)
    class_counts = array_append(
        concat(common_counts, "rarer"), length(rare_chars) - _sum_counts("rarer")
    )
    return select_with_barrier(
        counts_df, *counts_df.drop("rarer").columns, own_classes=class_counts
    )


def _with_weights(texts: DataFrame) -> DataFrame:
    """Return ``lang``, ``text`` and a ``weight`` of ``FULL_WEIGHT``, reduced for members of large duplicate clusters.

    Each text belongs to two clusters, keyed by language, size bucket and either its minimum or its maximum sentence
    hash. A near duplicate almost always shares at least one cluster with its original. Only clusters exceeding
    ``MAX_FAMILY_SHARE`` are joined back, so the lookup table does not grow with the corpus.
    """
    size = octet_length("text")
    hash_selectors = (array_min, array_max)
    sentences = F.filter(
        split("text", r"\."), lambda sentence: octet_length(sentence) >= SENTENCE_BYTES
    )
    hashed = select_with_barrier(
        texts,
        "lang",
        "text",
        hashes=transform(sentences, lambda sentence: xxhash64(sentence)),
    )
    cluster_keys = [
        xxhash64(
            lit(i),
            "lang",
            floor(log(SIZE_STEP, size)),
            coalesce(select_hash("hashes"), xxhash64("text")),
        )
        for i, select_hash in enumerate(hash_selectors)
    ]
    members = hashed.select(
        "lang", size.alias("size"), explode(array(*cluster_keys)).alias("family")
    )
    totals = members.groupingSets([["lang", "family"], ["lang"]], "lang", "family").agg(
        F.count("*").alias("copies"), F.sum("size").alias("size")
    )
    totals = materialize(totals.filter("copies > 1"))
    is_language_total = col("family").isNull()
    size_limits = totals.filter(is_language_total).select(
        "lang", (col("size") / len(hash_selectors) * MAX_FAMILY_SHARE).alias("most")
    )
    large_clusters = (
        LookupTable(size_limits, ["lang"])
        .join(totals.filter(~is_language_total), row_id=["family"])
        .filter("size > most")
    )
    weight_factor = greatest(1 / col("copies"), col("most") / col("size"))
    cluster_weights = LookupTable(
        large_clusters.select(
            "family", "copies", ceil(FULL_WEIGHT * weight_factor).alias("due")
        ),
        ["family"],
        "copies",
    )

    weighted = hashed.withColumn("weight", lit(FULL_WEIGHT))
    for cluster_key in cluster_keys:
        joined = cluster_weights.join(
            weighted.withColumn("family", cluster_key), "left", ["text"]
        )
        weighted = joined.select(
            *hashed.columns, least("weight", "due").alias("weight")
        )
    return weighted.drop("hashes")


def build_reference_histograms(documents: DataFrame) -> DataFrame:
    """Build reference histograms for each ``lang`` from all of its documents.

    ``class_counts`` holds character counts per class. ``word_counts`` holds the frequencies of the lowercased
    ``common_words``, followed by one bin for all other words. Counts are weighted by ``FULL_WEIGHT``. Large clusters of
    exact or near duplicates are downweighted, as they would otherwise skew the reference and cause clean documents to
    be rejected. Documents with a null or undetermined language are excluded.
    """
    texts = documents.select("lang", text_or_empty().alias("text")).filter(
        col("lang") != UNDETERMINED_LANGUAGE
    )
    # An empty-string sentinel carries the document totals. It has the highest count, so the top-k filter retains it.
    word = explode(concat("short_words", array(lit("")))).alias("word")
    occurrences = _with_histograms(_with_weights(texts)).select(
        "lang", "weight", "n_words", "own_classes", word
    )
    weight = col("weight")
    is_total = col("word") == ""
    class_sums = [
        F.sum(when(is_total, weight * col("own_classes")[i]))
        for i in range(len(RARE_CHAR_CLASSES) + 3)
    ]
    word_counts = occurrences.groupBy("lang", lower("word").alias("word")).agg(
        F.sum(weight * when(is_total, col("n_words")).otherwise(1)).alias("uses"),
        array(*class_sums).alias("classes"),
    )
    top_words = top_k_per_key(
        word_counts, ["lang"], [desc("uses"), "word"], COMMON_WORDS + 1
    )
    language_stats = top_words.groupBy("lang").agg(
        min_by("classes", "rank").alias("class_counts"),
        F.max("uses").alias("reference_words"),
        sort_array(collect_list(when(~is_total, struct("rank", "word", "uses")))).alias(
            "listed"
        ),
    )
    references = language_stats.select(
        "lang",
        "class_counts",
        _sum_counts("class_counts").alias("reference_characters"),
        col("listed.word").alias("common_words"),
        array_append(
            "listed.uses", col("reference_words") - _sum_counts("listed.uses")
        ).alias("word_counts"),
        "reference_words",
    )
    return materialize(references)


def _map_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each pair of adjacent array elements."""
    n_pairs = greatest(F.size(values) - 1, lit(0))
    return zip_with(
        F.slice(values, 1, n_pairs),
        F.slice(values, 2, n_pairs),
        lambda left, right: combine(left, right),
    )


def _adjacent_duplicates(sorted_values: Column) -> Column:
    """Return the elements of a sorted array that equal the previous element."""
    return F.filter(sorted_values, lambda value, i: value == get(sorted_values, i - 1))


def _count_repeated_trigram_words(trigrams: Column, repeats: Column) -> Column:
    """Count the words covered by the ``trigrams`` that appear in ``repeats``."""

    def find_duplicate_positions(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry["key"] == get(sorted_entries, i - 1)["key"]) | (
                entry["key"] == get(sorted_entries, i + 1)["key"]
            )

        return F.filter(sorted_entries, is_duplicate)["at"]

    starts_by_search = transform(
        trigrams, lambda key, i: when(array_contains(repeats, key), i).otherwise(-1)
    )
    indexed = transform(
        trigrams, lambda key, i: struct(key.alias("key"), i.alias("at"))
    )
    starts_by_sort = transform(array(sort_array(indexed)), find_duplicate_positions)[0]
    starts = when(
        F.size(repeats) <= SMALL_REPEAT_THRESHOLD, array_remove(starts_by_search, -1)
    ).otherwise(starts_by_sort)
    covered = array_distinct(
        flatten(transform(starts, lambda i: array(i, i + 1, i + 2)))
    )
    return when(F.size(repeats) > 0, F.size(covered)).otherwise(0)


def _compute_metrics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``COUNT_COLUMNS``, ``n_characters``, ``own_classes`` and ``own_words`` (common word counts)."""
    passthrough_columns = [
        *df.drop("text").columns,
        "n_words",
        "word_chars",
        "own_classes",
    ]
    lines = F.filter(split("text", "\n"), lambda line: btrim(line, lit(BLANKS)) != "")
    df = select_with_barrier(
        _with_histograms(df),
        *passthrough_columns,
        n_characters=length("text"),
        n_symbols=length(regexp_replace("unusual", f"[^{SYMBOLS}]+", "")).cast("long"),
        lines=sort_array(lines),
        # Pad each short word with its own spaces so removing a match leaves the adjacent words' delimiters intact.
        spaced=lower(concat(lit(" "), concat_ws("  ", "short_words"), lit(" "))),
        hashes=transform("words", lambda word: xxhash64(word)),
    )
    passthrough_columns += ["n_characters", "n_symbols"]

    def count_occurrences(word: Column) -> Column:
        padded_word = concat(lit(" "), word, lit(" "))
        removed_bytes = octet_length("spaced") - octet_length(
            replace("spaced", padded_word)
        )
        return (removed_bytes / octet_length(padded_word)).cast("long")

    df = select_with_barrier(
        df,
        *passthrough_columns,
        n_dup_lines=F.size(_adjacent_duplicates(col("lines"))).cast("long"),
        own_words=transform("common_words", count_occurrences),
        pairs=_map_adjacent_pairs(col("hashes"), xxhash64),
    )
    passthrough_columns += ["n_dup_lines", "own_words"]
    df = select_with_barrier(
        df, *passthrough_columns, windows=_map_adjacent_pairs(col("pairs"), xxhash64)
    )
    df = select_with_barrier(
        df, *passthrough_columns, "windows", ordered=sort_array("windows")
    )
    df = select_with_barrier(
        df,
        *passthrough_columns,
        "windows",
        repeats=array_distinct(_adjacent_duplicates(col("ordered"))),
    )
    n_repeat_words = _count_repeated_trigram_words(col("windows"), col("repeats")).cast(
        "long"
    )
    return select_with_barrier(df, *passthrough_columns, n_repeat_words=n_repeat_words)


def _apply_quality_rules(
    documents: DataFrame,
    passthrough: Column,
    references: DataFrame,
    thresholds: QualityThresholds,
) -> DataFrame:
    if references.count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    valid_references = references.filter(
        col("reference_words") >= FULL_WEIGHT * max(thresholds.guard_reference_words, 1)
    )
    df = documents.select(
        passthrough.alias("row"), "lang", text_or_empty().alias("text")
    )
    df = _compute_metrics(df.join(broadcast(valid_references), "lang", "left"))

    n_words = col("n_words")
    n_characters = col("n_characters")
    doc_word_counts = array_append("own_words", n_words - _sum_counts("own_words"))
    word_distance = jensen_shannon_distance(
        doc_word_counts, n_words, col("word_counts"), col("reference_words")
    )
    character_distance = jensen_shannon_distance(
        col("own_classes"),
        n_characters,
        col("class_counts"),
        col("reference_characters"),
    )
    df = select_with_barrier(
        df,
        "row",
        *COUNT_COLUMNS,
        base_failed=(n_words < thresholds.min_words)
        | (100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words),
        character_distance=when(
            n_characters >= max(thresholds.guard_characters, 1), character_distance
        ),
        word_distance=when(n_words >= max(thresholds.guard_words, 1), word_distance),
    )
    is_outlier = col("character_distance") > thresholds.max_character_distance
    is_outlier |= col("word_distance") > thresholds.max_word_distance
    return df.withColumn("kept", ~col("base_failed") & ~is_outlier.eqNullSafe(True))


def quality_report(
    documents: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each row's full ``text``, using the references for its ``lang``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts characters in
    ``SYMBOLS``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    in repeated trigrams. ``base_failed`` flags documents with too few words or too much repetition. All other
    documents are kept unless ``character_distance`` or ``word_distance`` exceeds its threshold. A distance equal to
    the threshold passes.

    A distance is null and ignored if the text is below the minimum sample size, the language is null, or its reference
    is too small. Null text is treated as empty. Duplicate rows are preserved, and empty input produces no rows.
    """
    return _apply_quality_rules(
        documents, col("doc_id"), references, thresholds
    ).withColumnRenamed("row", "doc_id")


def filter_by_quality(
    documents: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the input rows that ``quality_report`` marks as ``kept``."""
    return (
        _apply_quality_rules(documents, struct("*"), references, thresholds)
        .filter("kept")
        .select("row.*")
    )
