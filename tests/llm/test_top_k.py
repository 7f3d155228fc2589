import numpy as np
import pyarrow as pa

from floatframe.llm import queries, queries_sql
from floatframe.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from floatframe.llm.top_k import top_k_inner_products
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    write_data_folder,
    run_sql,
    table,
    with_conflicting_columns,
)


def make_clustered_vectors(num_vectors, dim=8, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, dim))
    centres *= 500 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (
        centres[rng.integers(30, size=num_vectors)]
        + rng.normal(size=(num_vectors, dim)) * 8
    ).astype(np.int64)


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark, table(rows, id=pa.int64(), vector=pa.list_(pa.int64()))
    )


def test_cover_tree_satisfies_covering_and_nesting_invariants():
    points = np.vstack([make_clustered_vectors(3000), np.ones((400, 8), np.int64)])
    tree = CoverTree.from_bytes(
        CoverTree.build(np.arange(len(points)), points).to_bytes()
    )
    assert (tree.points == points[tree.ids]).all()
    for node, (start, size) in enumerate(zip(tree.start, tree.size)):
        node_points = points[tree.ids[start : start + size]]
        assert np.isclose(
            np.linalg.norm(node_points - node_points[0], axis=1).max(),
            tree.radius[node],
        )
        children = slice(
            tree.first_child[node], tree.first_child[node] + tree.children[node]
        )
        assert not tree.children[node] or (
            tree.size[children].sum(),
            tree.start[children][0],
        ) == (size, start)


def test_search_is_exact_and_prunes_most_pairs_on_clustered_data():
    points = make_clustered_vectors(24_000)
    query_tree = CoverTree.build(np.arange(4000), points[:4000])
    data_tree = CoverTree.build(np.arange(20_000), points[4000:])
    search = DualTreeSearch(
        query_tree, data_tree, 3, np.full(4000, NO_SCORE), skip_own_id=False
    )
    positions, ids, _ = search.run()
    for position in range(0, 4000, 40):
        scores = points[4000:] @ points[query_tree.ids[position]]
        assert (
            ids[positions == position].tolist()
            == np.argsort(-scores, kind="stable")[:3].tolist()
        )
    assert search.compared < 0.2 * 4000 * 20_000


def test_multi_block_top_k_matches_brute_force_with_ties_and_edge_cases(spark):
    valid_vectors = dict(
        enumerate(
            [
                *make_clustered_vectors(500, 3).tolist(),
                *[[400, 400, 0]] * 250,
                [0, 0, 0],
                [7],
                [],
                [2**30, 1, 1],
            ]
        )
    )
    edge_case_rows = [
        (900, None),
        (901, [1, None, 1]),
        (None, [999, 999, 999]),
        (902, [2**40, 0, 0]),
        (0, valid_vectors[0]),
    ]
    vectors_df = make_vectors_df(spark, [*valid_vectors.items(), *edge_case_rows])
    result_df = top_k_inner_products(
        vectors_df, vectors_df, 4, skip_own_id=True, block_rows=100
    )
    expected = []
    for query_id, vector in valid_vectors.items():
        ranked = sorted(
            (-sum(x * y for x, y in zip(vector, valid_vectors[id_])), id_)
            for id_ in valid_vectors
            if id_ != query_id
        )
        expected += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(ranked[:4], 1)
        ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        top_k_inner_products(
            make_vectors_df(spark, []), make_vectors_df(spark, []), 3
        ).collect()
        == []
    )


def test_null_and_non_finite_embeddings_are_excluded(spark, tmp_path):
    vectors = [
        [0.5, -0.01],
        [float("nan"), 1],
        [float("inf"), 1],
        None,
        [None, 1],
        [0.25, 0.25],
        [0.25, 0.25],
        [0, 0],
    ]
    embeddings = table(
        zip(range(0, 80, 10), vectors),
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
    )
    data_dir = write_data_folder(tmp_path, embeddings=embeddings)
    expected = run_sql(queries_sql.NEAREST_EMBEDDINGS, data_dir, "embeddings")
    assert len(expected) == 6
    assert_same_rows(queries.nearest_embeddings(spark, data_dir), expected)
