"""Executor-side helpers for ragged arrays, represented as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from floatframe.llm.memory import iter_with_memory_release

# Maximum bytes of text a task processes per batch. A single text over the limit is not split.
SLICE_BYTES = 4 * 2**20
# Lower limit for steps whose intermediate arrays are roughly 30x the size of the input text.
SMALL_SLICE_BYTES = 2**20
MEMO_BYTES = 32 * 2**20


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of ``texts``, which must not contain nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets without copying or validating the bytes. Inverse of ``to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, _ = to_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths.to_numpy())


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the bytes of ``text`` in each."""
    for batch in iter_with_memory_release(batches):
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[row_slice]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def respelled(self, replacements: pa.Array) -> TokenizedTexts:
        """Map each distinct token to its replacement and rebuild the dictionary."""
        encoded = replacements.dictionary_encode()
        return self._replace(
            distinct=encoded.dictionary, codes=encoded.indices.to_numpy()[self.codes]
        )

    def frequencies(self) -> tuple[TokenizedTexts, np.ndarray]:
        """Return each text's distinct tokens and their counts."""
        keys = np.sort(row_indices(self.offsets) << 32 | self.codes)
        runs = run_offsets(keys)
        codes = (keys[runs[:-1]] & 0xFFFFFFFF).astype(self.codes.dtype)
        return self._replace(
            codes=codes, offsets=np.searchsorted(runs, self.offsets)
        ), np.diff(runs)

    def concatenated(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct token, concatenate the lists for each text's tokens in order."""
        values, offsets = from_lists(lists.take(self.codes))
        return to_lists(values, offsets[self.offsets])


def cut(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> TokenizedTexts:
    """Split texts before each byte flagged in ``is_boundary``, a mask one element longer than ``data``."""
    is_boundary[offsets] = True
    token_offsets = np.flatnonzero(is_boundary)
    return TokenizedTexts.of(
        from_bytes(data, token_offsets), np.searchsorted(token_offsets, offsets)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return TokenizedTexts.of(
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[
            lengths_to_offsets(pc.list_value_length(split).to_numpy())
        ],
    )


def character_ngrams(
    words: pa.Array, longest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield character n-gram hashes and offsets for n from 1 to ``longest``, padding words with a space at each end."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    lengths = np.diff(offsets)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))
    hashes = np.ones(len(code_points), np.uint64)
    for n in range(1, longest + 1):
        last_chars = code_points[n - 1 :]
        hashes = splitmix64(hashes[: len(last_chars)] + last_chars)
        yield hashes[remaining_chars[: len(last_chars)] >= n], lengths_to_offsets(
            np.maximum(lengths - n + 1, 0)
        )


class BoundedCache:
    """Memoizes a function from strings to lists. New results are cached only while they fit within ``MEMO_BYTES``."""

    def __init__(self, function: Callable[[pa.Array], pa.ListArray]):
        self._function = function
        self._keys = pa.array([], pa.large_string())
        self._values = pa.array([], pa.list_(pa.int32()))

    def __call__(self, distinct: pa.Array) -> pa.ListArray:
        indices = pc.index_in(distinct, self._keys).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._keys) + np.arange(len(misses))
        new_keys = distinct.take(misses)
        values = (
            pa.concat_arrays([self._values, self._function(new_keys)])
            if len(misses)
            else self._values
        )
        if self._keys.nbytes + new_keys.nbytes + values.nbytes <= MEMO_BYTES:
            self._keys, self._values = pa.concat_arrays([self._keys, new_keys]), values
        return values.take(indices)
