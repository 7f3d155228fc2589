import math
import random
import re
from collections import Counter

import pytest

from floatframe.llm import quality
from floatframe.llm.quality import (
    filter_by_quality,
    build_reference_histograms,
    quality_report,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_FRAGMENTS,
    documents,
    get_executed_plan,
    generate_text,
)

CLEAN_ROWS = [(100 + seed, generate_text(seed, 150), "aa") for seed in range(100)]
# Synthetic low-quality texts, including a mislabelled text in another artificial language.
LOW_QUALITY_ROWS = [
    (300, generate_text(300, 150).upper(), "aa"),
    (301, generate_text(301, 150).replace(" ", "$$$ "), "aa"),
    (302, generate_text(302, 150, "sch ung ei ck ö"), "aa"),
    (303, (generate_text(303, 20) + "\n") * 9, "aa"),
    (304, generate_text(304, 49), "aa"),
]


def compute_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    return build_reference_histograms(
        documents(
            spark, [*CLEAN_ROWS, *EDGE_CASE_ROWS, (9, None, "bb"), (10, "tiny", "cc")]
        )
    )


def test_base_metrics_match_brute_force(spark, references):
    rng = random.Random(0)
    fragments = [*EDGE_CASE_FRAGMENTS, *["a b ", "c\n", " "] * 20]
    rows = EDGE_CASE_ROWS + [
        (100 + size, "".join(rng.choices(fragments, k=size))) for size in range(200)
    ]
    report_df = quality_report(
        documents(spark, [(*row, "aa") for row in rows]), references
    )
    expected = Counter(
        (doc_id, *compute_base_metrics(text or "")) for doc_id, text in rows
    )
    assert Counter(row[:7] for row in report_df.collect()) == expected
    assert "Python" not in get_executed_plan(
        report_df
    ) and "hashpartitioning" not in get_executed_plan(report_df)


def test_word_distance_matches_jensen_shannon_distance(spark, references):
    word_counts = Counter(word for _, text, _ in CLEAN_ROWS for word in text.split())
    short_words = [
        word for word in word_counts if len(word) <= quality.SHORT_WORD_LENGTH
    ]
    common_words = sorted(short_words, key=lambda word: (-word_counts[word], word))[
        : quality.COMMON_WORDS
    ]

    def to_distribution(counts):
        frequencies = [counts[word] / counts.total() for word in common_words]
        return [*frequencies, 1 - sum(frequencies)]

    text = generate_text(999, 200).title()
    pairs = zip(
        to_distribution(Counter(text.lower().split())), to_distribution(word_counts)
    )
    divergence = sum(
        prob * math.log2(2 * prob / sum(pair)) / 2
        for pair in pairs
        for prob in pair
        if prob
    )
    (row,) = quality_report(documents(spark, [(1, text, "aa")]), references).collect()
    assert row.word_distance == pytest.approx(math.sqrt(divergence))


def test_filter_drops_low_quality_rows_and_preserves_clean_rows(spark, references):
    filtered_df = filter_by_quality(
        documents(spark, CLEAN_ROWS + LOW_QUALITY_ROWS), references
    )
    assert filtered_df.collect() == documents(spark, CLEAN_ROWS).collect()


def test_distance_checks_are_skipped_for_short_texts_and_unknown_languages(
    spark, references
):
    foreign_text = generate_text(1, 300, "sch ung ei ck ö").upper()
    rows = [
        (1, foreign_text, None),
        (2, foreign_text, "bb"),
        (3, foreign_text, "cc"),
        (4, " ".join(map(str, range(50))), "aa"),
    ]
    report_df = quality_report(documents(spark, rows), references).select(
        "character_distance", "word_distance", "kept"
    )
    assert list(map(tuple, report_df.collect())) == [(None, None, True)] * 4


def test_empty_input_returns_empty_report(spark):
    empty_df = documents(spark, [])
    assert (
        quality_report(empty_df, build_reference_histograms(empty_df)).collect() == []
    )


@pytest.mark.parametrize("edited", [False, True])
def test_duplicates_do_not_skew_reference_histograms(spark, edited):
    # A third of the rows repeat one long synthetic uppercase notice, either verbatim or with one word inserted.
    notice = (
        ". ".join(generate_text(seed, 12, "sch ung ei ck ö") for seed in range(100))
        .upper()
        .split()
    )
    duplicate_rows = [
        (
            500 + i,
            " ".join([*notice[: 20 * i], *["X"] * edited, *notice[20 * i :]]),
            "aa",
        )
        for i in range(50)
    ]
    corpus_df = documents(spark, CLEAN_ROWS + duplicate_rows)
    assert (
        filter_by_quality(corpus_df, build_reference_histograms(corpus_df)).collect()
        == documents(spark, CLEAN_ROWS).collect()
    )
