"""Batched forward-backward inference for linear-chain CRFs."""

from __future__ import annotations

import numpy as np

from floatframe.llm import arrays


def forward_backward(
    potentials: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts summed over all sequences.

    ``potentials`` has one row of non-negative label weights per position, and ``transitions[a, b]`` is the positive
    weight of label b following a. Positions are packed in time-major order, longest sequence first, so each time step
    is a contiguous slice. Messages are normalized at each step to stay numerically stable at any sequence length.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = arrays.lengths_to_offsets(batch_sizes)
    pack_order = offsets[longest_first][
        arrays.concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + arrays.row_indices(step_offsets)
    weights = potentials.take(pack_order, axis=0)
    ones = np.ones((len(transitions), 1), potentials.dtype)
    transitions = transitions.astype(potentials.dtype)
    steps = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            batch_sizes[1:].tolist(),
        )
    )

    forward = weights / (weights @ ones)
    for prev_start, start, batch_size in steps:
        step_weights = weights[start : start + batch_size]
        incoming = forward[prev_start : prev_start + batch_size] @ transitions
        step_weights /= (incoming * step_weights) @ ones
        np.multiply(incoming, step_weights, out=forward[start : start + batch_size])

    backward = np.ones_like(forward)
    expected = np.zeros_like(transitions)
    for prev_start, start, batch_size in reversed(steps):
        outgoing = (
            weights[start : start + batch_size] * backward[start : start + batch_size]
        )
        np.matmul(
            outgoing, transitions.T, out=backward[prev_start : prev_start + batch_size]
        )
        expected += forward[prev_start : prev_start + batch_size].T @ outgoing

    unpack_order = np.empty_like(pack_order)
    unpack_order[pack_order] = np.arange(len(pack_order))
    marginals = forward * backward
    return (marginals / (marginals @ ones)).take(
        unpack_order, axis=0
    ), expected * transitions
