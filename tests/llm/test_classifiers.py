import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from floatframe.llm.crf import forward_backward
from floatframe.llm.language import (
    filter_by_language_score,
    detect_language,
    train_language_model,
)
from floatframe.llm.sampling import collect_texts
from floatframe.llm.toxicity import toxicity_score, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

# Synthetic test data: syllables for three artificial languages, and placeholder insults.
LANGUAGES = {
    "aa": "ta re mi so lu ka",
    "bb": "sch ung ta ei ck ö",
    "cc": "ño ci re ón que ll",
}
INSULTS = ("blockhead", "nitwit", "dunce")


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 9, 11])
    potentials = rng.random((11, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in itertools.pairwise(np.unique(offsets)):
        paths = np.array(list(itertools.product(range(3), repeat=stop - start)))
        positions = np.arange(start, stop)
        weights = potentials[positions, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(potentials, offsets, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_sample_is_bounded_with_duplicates_and_independent_of_partitioning(spark):
    rows = [(seed, generate_text(seed, 20), "common") for seed in range(600)] + [
        (0, "copy", "common")
    ] * 300
    labelled_df = documents(spark, [*rows, (0, "only one", "rare")]).withColumn(
        "label", col("lang")
    )
    sample = collect_texts(labelled_df, 20_000)
    assert 4000 < sum(map(len, sample["text"].to_pylist())) <= 10_100
    assert set(sample["label"].to_pylist()) == {"common", "rare"}
    assert sample == collect_texts(labelled_df.repartition(3), 20_000)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (seed, generate_text(seed, 60, syllables), lang)
        for seed in range(30)
        for lang, syllables in LANGUAGES.items()
    ]
    return train_language_model(
        documents(spark, [*rows, *EDGE_CASE_ROWS, (99, None, "dd"), (98, "123", "ee")]),
        steps=40,
    )


def predict_languages(spark, model, rows):
    return (
        documents(spark, rows)
        .select(detect_language("text", model).alias("found"))
        .select("found.*")
        .collect()
    )


def test_detects_language_of_unseen_texts(spark, language_model):
    langs = list(LANGUAGES) * 30
    predictions = predict_languages(
        spark,
        language_model,
        [
            (0, generate_text(500 + i, 8, LANGUAGES[lang]))
            for i, lang in enumerate(langs)
        ],
    )
    assert [row.lang for row in predictions] == langs
    assert language_model.languages == list(LANGUAGES)


def test_detects_language_switches_and_disambiguates_shared_word_by_context(
    spark, language_model
):
    (prediction,) = predict_languages(
        spark,
        language_model,
        [(0, "Misolu kalu ta soka miso, 42 schung eick ta öck ungsch eiö")],
    )
    assert list(map(tuple, prediction.spans)) == [(0, 5, "aa"), (6, 6, "bb")]
    assert (prediction.lang, prediction.score) == (
        "bb",
        pytest.approx(6 / 11, abs=0.05),
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, language_model):
    predictions = predict_languages(spark, language_model, EDGE_CASE_ROWS)
    assert [
        doc_id
        for (doc_id, _), row in zip(EDGE_CASE_ROWS, predictions)
        if row.lang == "und"
    ] == [1, 2, 3, -8]
    assert all(0 <= row.score <= 1 for row in predictions)
    assert predict_languages(spark, language_model, [(1, None)]) == [("und", 0.0, [])]
    df = documents(spark, EDGE_CASE_ROWS)
    assert (
        filter_by_language_score(df, language_model, min_score=0).collect()
        == df.collect()[3:-1]
    )


def test_language_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []))
    assert {
        (row.lang, row.score) for row in predict_languages(spark, model, EDGE_CASE_ROWS)
    } == {("und", 0.0)}
    assert predict_languages(spark, model, []) == []


def labels(spark, rows):
    return with_conflicting_columns(
        spark, table(rows, doc_id=pa.int64(), toxic=pa.int32())
    )


def score_toxicity(spark, model, rows):
    return [
        score
        for (score,) in documents(spark, rows)
        .select(toxicity_score("text", model))
        .collect()
    ]


def test_toxicity_model_generalizes_to_word_variants_and_long_texts(spark):
    def make_text(seed):
        return f"{generate_text(seed, 30)} {random.Random(seed).choice(INSULTS) * (seed % 4 == 0)} {generate_text(-seed, 30)}"

    label_rows = [(seed, int(seed % 4 == 0)) for seed in range(100, 400)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (100, 1),
    ]
    train_df = documents(
        spark, EDGE_CASE_ROWS + [(seed, make_text(seed)) for seed in range(100, 400)]
    )
    model = train_toxicity_model(train_df, labels(spark, label_rows))
    held_out_scores = score_toxicity(
        spark, model, [(seed, make_text(seed)) for seed in range(400, 500)]
    )
    assert [score >= 0.5 for score in held_out_scores] == [
        seed % 4 == 0 for seed in range(400, 500)
    ]
    assert (
        min(
            score_toxicity(
                spark,
                model,
                [(0, "BLOCKHEADS!"), (1, generate_text(1, 50_000) + " nitwit.")],
            )
        )
        >= 0.5
    )
    assert all(
        0 <= score < 0.5
        for score in score_toxicity(spark, model, EDGE_CASE_ROWS)
        + score_toxicity(spark, model, [(1, None)])
    )


def test_toxicity_model_trained_on_empty_input_scores_zero(spark):
    model = train_toxicity_model(documents(spark, []), labels(spark, []))
    assert set(score_toxicity(spark, model, EDGE_CASE_ROWS)) == {0.0}
    assert score_toxicity(spark, model, []) == []
