import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from floatframe.llm import divide_skip, jaccard
from floatframe.llm.components import connected_components
from floatframe.llm.divide_skip import InvertedIndex, PostingList
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

inverted_lists = strategies.builds(
    PostingList,
    strategies.sets(strategies.integers(0, 30), min_size=1).map(sorted),
    strategies.integers(1, 4),
)


@settings(deadline=None, max_examples=200)
@given(
    strategies.lists(inverted_lists),
    strategies.integers(1, 15),
    strategies.integers(1, 3),
)
def test_divide_skip_returns_exactly_the_members_meeting_min_count(
    posting_lists, min_count, step
):
    counts = Counter(
        member for members, weight in posting_lists for member in members * weight
    )
    sorted_lists = sorted(
        posting_lists, key=lambda posting_list: len(posting_list.members)
    )
    actual = divide_skip.divide_skip(
        sorted_lists, min_count, lambda member: member + -member % step
    )
    assert list(actual) == sorted(
        (member, n)
        for member, n in counts.items()
        if n >= min_count and member % step == 0
    )


def test_probe_count_is_linear_for_many_near_duplicates(monkeypatch):
    probe_counter = itertools.count()
    original_bisect = divide_skip.bisect_left
    monkeypatch.setattr(
        divide_skip,
        "bisect_left",
        lambda *args: (next(probe_counter), original_bisect(*args))[1],
    )
    shingle_sets = np.tile(np.arange(200), (2000, 1))
    for row in range(2000):
        shingle_sets[row, row % 195 : row % 195 + 5] += 1000 * (row + 1)
    index = InvertedIndex(
        shingle_sets.ravel(), np.arange(2001) * 200, np.full(2000, 200)
    )
    assert len(list(index.links(Fraction(4, 5), np.arange(2000), merge=True))) == 1999
    assert next(probe_counter) < 2000 * 400


def compute_shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force(rows):
    """Return the expected near-duplicate pairs and per-row group assignments.

    Pairs link distinct shingle sets, each represented by its smallest document ID.
    """
    shingles = {
        doc_id: compute_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    similar_pairs = [
        (a, b)
        for a, b in itertools.combinations(sorted(shingles), 2)
        if shingles[a] and similar(shingles[a], shingles[b])
    ]
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in similar_pairs:
        min_label, max_label = sorted([components[a], components[b]])
        components = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in components.items()
        }
    duplicate_ids = {b for a, b in similar_pairs if shingles[a] == shingles[b]}
    groups = Counter(
        (doc_id, len(compute_shingles(text)), components.get(doc_id))
        for doc_id, text in rows
    )
    return [pair for pair in similar_pairs if not duplicate_ids & set(pair)], groups


def similar(left, right):
    overlap = len(left & right)
    return 5 * overlap >= 4 * (len(left) + len(right) - overlap)


def make_near_duplicates():
    rng, texts = random.Random(1), []
    for cluster_id, size in enumerate([70, 12, 5, 2]):
        for _ in range(size):
            words = generate_text(cluster_id, 90).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(90)] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    vocabulary = [f"w{i}" for i in range(200)]
    texts += [" ".join(vocabulary[start : start + 49]) for start in range(0, 60, 5)]
    texts += [" ".join(vocabulary[150 : 150 + length]) for length in (8, 9, 11)]
    texts += [
        f"{generate_text(77, 40)} {generate_text(seed, 40)}" for seed in range(20, 30)
    ]
    texts += ["Few Words", "few\twords ", "few words more", "É", "é"]
    rng.shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(texts, 100)]


@pytest.mark.parametrize("block_documents", [4096, 8])
def test_pairs_and_groups_match_brute_force(spark, monkeypatch, block_documents):
    monkeypatch.setattr(
        jaccard, "BLOCK_SHINGLES", block_documents * jaccard.DOCUMENT_SHINGLES
    )
    expected_pairs, expected_groups = brute_force(make_near_duplicates())
    join = jaccard.JaccardJoin(documents(spark, make_near_duplicates()))
    assert (
        sorted((row.doc_id, row.other_id) for row in join.pairs().collect())
        == expected_pairs
    )
    assert Counter(map(tuple, join.groups().collect())) == expected_groups


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, text),
            (19, text + " more"),
            (21, text),
            (21, "another text"),
        ],
    )
    deduplicated_df = jaccard.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 3, 4, 5, 6, None, -8, 19]
    )


def test_deduplication_of_empty_input_returns_no_rows(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graph(strained):
    path = random.Random(0).sample(range(12), 12)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (None, 3),
    ]
    components_df = connected_components(
        strained.createDataFrame(edges, "a long, b long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(path, 0) | dict.fromkeys(
        [500, *range(100, 200)], 100
    )
