"""End-to-end tests of the built-in jobs and the corpus pipeline on sample data."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from floatframe.llm import queries, queries_sql
from floatframe.workspace import run_concurrently
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_data_folder,
    make_document_table,
    documents,
    generate_text,
    run_sql,
)

JOBS = (
    *(
        "near_duplicate_groups",
        "nearest_embeddings",
        "archived_pages",
        "document_languages",
        "toxicity_scores",
    ),
    *("quality_verdicts", "token_counts", "packing_manifest", "sentence_piece_digests"),
)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return dict(
        zip(
            JOBS,
            run_concurrently(
                spark,
                lambda job: getattr(queries, job)(spark, sample_dir).toArrow(),
                JOBS,
            ),
        )
    )


@pytest.fixture(scope="module")
def joined(results, sample_dir):
    return (
        lambda job, table_name: results[job]
        .to_pandas()
        .merge(pd.read_parquet(f"{sample_dir}/{table_name}.parquet"))
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        ("nearest_embeddings", "embeddings"),
        ("archived_pages", "pages"),
        ("near_duplicate_groups", "documents"),
    ],
)
def test_job_matches_reference_sql(results, sample_dir, job, name):
    expected = run_sql(getattr(queries_sql, job.upper()), sample_dir, name)
    assert results[job].schema.types == expected.schema.types
    assert_same_rows(results[job], expected)


def test_counts_checksums_and_digests_match_reference_tokenizers(
    joined, library_ids, piece_library
):
    counts_df = joined("token_counts", "documents")
    ids_by_doc = dict(zip(counts_df.doc_id, map(library_ids, counts_df.text)))
    assert counts_df.n_tokens.tolist() == list(map(len, ids_by_doc.values()))
    pieces_df = joined("packing_manifest", "documents")
    for piece in pieces_df.itertuples():
        expected_ids = [*ids_by_doc[piece.doc_id], 1][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    assert (
        pieces_df.length.sum()
        == (counts_df.n_tokens + 1).sum()
        > 0.99 * 2048 * pieces_df.sequence_id.nunique()
    )
    for row in joined("sentence_piece_digests", "documents").itertuples():
        expected_ids = piece_library.encode(row.text, add_eos=True)
        texts = (" ".join(map(str, expected_ids)), piece_library.decode(expected_ids))
        assert [row.ids_sha256, row.decoded_sha256] == [
            hashlib.sha256(text.encode()).hexdigest() for text in texts
        ]


def test_classifiers_are_accurate_on_held_out_fold(joined):
    languages_df = joined("document_languages", "documents")
    assert languages_df.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in languages_df.doc_id
    ]
    assert languages_df.query("held_out").eval("lang == lang_pred").mean() > 0.98
    scores_df = joined("toxicity_scores", "labels").query("held_out")
    assert (
        scores_df.query("toxic == 1").predicted.mean() > 0.8
        and scores_df.query("toxic == 0").predicted.mean() < 0.02
    )


def test_quality_verdicts_agree_with_labels(joined):
    quality_df = joined("quality_verdicts", "labels").query("not base_failed")
    assert (
        quality_df.query("quality == 1").kept.mean() > 0.99
        and quality_df.query("quality == 0").kept.mean() < 0.2
    )


def test_pipeline_applies_each_stage(spark, tmp_path):
    clean_rows = [(100 + seed, generate_text(seed, 120), "aa") for seed in range(40)]
    rows_to_drop = [
        (200, generate_text(200, 120).upper(), "aa"),
        (201, clean_rows[0][1] + " more", "aa"),
        clean_rows[1],
    ]
    source_df = documents(spark, [*EDGE_CASE_ROWS, *clean_rows, *rows_to_drop])
    pieces_df = corpus_pipeline.run(
        spark,
        write_data_folder(tmp_path, documents=source_df.toArrow()),
        f"{tmp_path}/out",
    )
    stage_dfs = [
        pd.read_parquet(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert [(len(df), list(df.columns)) for df in stage_dfs] == [
        (num_rows, source_df.columns) for num_rows in (48, 43, 41)
    ]
    assert sorted(row.doc_id for row in pieces_df.where("start = 0").collect()) == [
        4,
        *range(100, 140),
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(tmp_path, documents=make_document_table([]))
        ).collect()
        == []
    )
