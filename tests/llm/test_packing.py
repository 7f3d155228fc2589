import random
from collections import Counter, defaultdict

import numpy as np

from floatframe.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_text,
)


def test_piece_placement_minimizes_sum_of_squares():
    capacity, rng, level_counts = 12, random.Random(0), Counter()
    packer = SumOfSquaresPacker(capacity)

    def simulate_placement(level, length):
        counts = level_counts - Counter([level]) + Counter([level + length])
        del counts[capacity]
        return counts

    for _ in range(500):
        length = rng.randint(1, capacity)
        candidates = [
            level for level in (0, *level_counts) if level + length <= capacity
        ]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert packer.best_level(length) == best_level
        packer.place(Piece(0, 0, length, np.zeros(length)))
        level_counts = simulate_placement(best_level, length)


def test_each_token_is_packed_exactly_once_without_gaps(spark, byte_bpe, library_ids):
    rows = EDGE_CASE_ROWS + [
        (100 + seed, generate_text(seed, seed)) for seed in range(150)
    ]
    packed_df = pack_documents(
        documents(spark, rows),
        byte_bpe,
        end_id=1,
        capacity=256,
        max_padding=2,
        max_open=10,
    )
    packed_tokens = Counter()
    sequences = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.length, piece.offset) == (
            len(ids),
            len(sequences[piece.sequence_id]),
        )
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id] += ids
    tokenized_docs = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    assert max(map(len, sequences.values())) == 256
    assert packed_tokens.total() > 0.98 * 256 * len(sequences)
    assert "Exchange" not in get_executed_plan(packed_df)

    for row in assemble_sequences(packed_df, pad_id=7, capacity=256).collect():
        padding = 0 if row.n_tokens.bit_count() == 1 else 256 - row.n_tokens
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == sequences[row.sequence_id] + [7] * padding
        )


def test_short_documents_are_not_split_when_padding_is_allowed(spark, byte_bpe):
    df = documents(spark, [(seed, generate_text(seed, 30)) for seed in range(40)])
    pieces = pack_documents(
        df, byte_bpe, end_id=1, capacity=256, max_padding=256
    ).collect()
    assert [piece.length for piece in pieces] == [piece.doc_tokens for piece in pieces]


def test_packing_is_independent_of_row_order_within_partition(spark, byte_bpe):
    rows = [(seed, generate_text(seed, seed)) for seed in range(60)]
    forward_df, reversed_df = (
        pack_documents(documents(spark, input_rows).coalesce(1), byte_bpe, 1, 64)
        for input_rows in (rows, rows[::-1])
    )
    assert forward_df.collect() == reversed_df.collect()


def test_empty_input_returns_no_pieces(spark, byte_bpe):
    assert pack_documents(documents(spark, []), byte_bpe, end_id=1).collect() == []
