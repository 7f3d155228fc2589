"""Vectorized SentencePiece BPE encoding and decoding as column functions."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from floatframe.llm import arrays
from floatframe.llm.columns import map_text_batches
from floatframe.llm.merge_rounds import MergeTable

# The character that represents a space in pieces.
WORD_BOUNDARY_MARKER = "▁"
SPACE = ord(" ")
# Used to detect models that normalize, trim or segment text differently from this module.
VALIDATION_TEXT = "  The ﬁrst  Ｐrobe:\tunbelievably 12345 naïve\n\U0001fae0 "
UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


class SentencePieceBpe:
    """A BPE model with byte fallback, a leading space and no normalization. Other model types are rejected.

    The sentencepiece library is only used to load the model. The vocabulary is serialized with the tasks, so executors
    need neither the library nor the model file.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.begin_id = model.bos_id()
        self.end_id = model.eos_id()
        self._unknown_id = model.unk_id()
        self._size = model.get_piece_size()
        ids = list(range(self._size))
        self._is_byte = np.array(model.is_byte(ids))
        self._is_control = np.array(model.is_control(ids))
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        normal_ids = np.flatnonzero(
            ~(self._is_byte | self._is_control | np.array(model.is_unknown(ids)))
        ).tolist()
        vocab = {
            model.id_to_piece(id_).replace(WORD_BOUNDARY_MARKER, " "): id_
            for id_ in normal_ids
        }

        _, ranks = np.unique(-np.array(model.get_score(ids)), return_inverse=True)
        splits = (
            (piece[:i], piece[i:], id_)
            for piece, id_ in vocab.items()
            for i in range(1, len(piece))
        )
        self._merges = MergeTable(
            {
                (vocab[a], vocab[b]): (ranks[id_], id_)
                for a, b, id_ in splits
                if a in vocab and b in vocab
            }
        )
        code_point_to_id = {
            ord(piece): id_ for piece, id_ in vocab.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

        id_to_bytes = {id_: piece.encode() for piece, id_ in vocab.items()}
        self._opens_word = np.array(
            [id_to_bytes.get(id_, b"").startswith(b" ") for id_ in ids]
        )
        id_to_bytes |= {
            id_: bytes([byte]) for byte, id_ in enumerate(self._byte_ids.tolist())
        }
        id_to_bytes[self._unknown_id] = model.decode([self._unknown_id]).encode()
        self._surfaces = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in ids], pa.large_binary()
        )

        spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
        if spans_words or self.encode_array(
            pa.array([VALIDATION_TEXT])
        ).to_pylist() != [model.encode(VALIDATION_TEXT)]:
            raise ValueError(
                f"{path} is not a BPE model of words with byte fallback and without normalization"
            )

    def encode(
        self, text: str | Column, add_begin: bool = False, add_end: bool = False
    ) -> Column:
        """Encode the full text as token ids, matching sentencepiece with sampling disabled.

        Null or empty text produces only the requested BOS and EOS ids. Rows are encoded independently, so duplicate
        rows, other columns and empty tables need no special handling.
        """
        return map_text_batches(
            lambda slices: self._encode_slices(slices, add_begin, add_end),
            text,
            "array<int>",
        )

    def round_trip(
        self, text: str | Column, add_begin: bool = False, add_end: bool = False
    ) -> Column:
        """Encode and decode in a single Python worker, returning a struct of ``ids`` and ``decoded`` text."""

        def encode_and_decode(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encode_slices(slices, add_begin, add_end):
                yield pa.StructArray.from_arrays(
                    [ids, self.decode_array(ids)], ["ids", "decoded"]
                )

        return map_text_batches(
            encode_and_decode, text, "ids array<int>, decoded string"
        )

    def decode(self, ids: str | Column) -> Column:
        """Decode an array of token ids to text, matching sentencepiece.

        Control ids are skipped, and each byte piece that is not part of a valid character becomes U+FFFD. A null array
        is treated as empty. Null and out-of-vocabulary ids decode as the unknown piece.
        """

        def decode_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                row_bytes = 4 * pc.list_value_length(id_lists).fill_null(
                    0
                ).to_numpy().astype(np.int64)
                for row_slice in arrays.bounded_slices(row_bytes, arrays.SLICE_BYTES):
                    yield self.decode_array(id_lists[row_slice])

        return arrow_udf(decode_slices, "string")(ids)

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        return next(self._encode_slices([texts], False, False))

    def _encode_slices(
        self, slices: Iterable[pa.Array], add_begin: bool, add_end: bool
    ) -> Iterator[pa.ListArray]:
        cached_word_ids = arrays.BoundedCache(self._word_ids)
        for texts in slices:
            words = self._words(texts)
            ids, offsets = arrays.from_lists(
                words.concatenated(cached_word_ids(words.distinct))
            )
            offset_shifts = np.arange(len(offsets))
            if add_begin:
                ids = np.insert(ids, offsets[:-1], self.begin_id)
                offsets = offsets + offset_shifts
            if add_end:
                ids = np.insert(ids, offsets[1:], self.end_id)
                offsets = offsets + offset_shifts
            yield arrays.to_lists(ids, offsets)

    @staticmethod
    def _words(texts: pa.Array) -> arrays.TokenizedTexts:
        """Split texts into words that include their leading spaces. Pieces never cross word boundaries."""
        data, offsets = arrays.to_bytes(texts)
        if WORD_BOUNDARY_MARKER.encode() in data.tobytes():
            data, offsets = arrays.to_bytes(
                pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
            )
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], SPACE)
        offsets = offsets + arrays.lengths_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        return arrays.cut(data, offsets, is_boundary)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Out-of-vocabulary characters fall back to byte pieces, which are never merged."""
        data, offsets = arrays.to_bytes(words)
        code_points, _ = arrays.to_code_points(words)
        is_lead_byte = data & 0xC0 != 0x80
        char_ids = self._character_ids.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        keep_mask = is_lead_byte | (char_ids < 0)
        symbols = np.where(char_ids < 0, self._byte_ids[data], char_ids)[keep_mask]
        return arrays.to_lists(
            *self._merges.apply(symbols, arrays.lengths_to_offsets(keep_mask)[offsets])
        )

    def decode_array(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        data, piece_offsets = arrays.to_bytes(self._surfaces.take(ids))
        try:
            runs = piece_offsets[arrays.run_offsets(self._is_byte[ids])]
            arrays.from_bytes(data, np.union1d(runs, piece_offsets[offsets])).validate(
                full=True
            )
            texts = arrays.from_bytes(data, piece_offsets[offsets]).cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(
                [
                    self._repaired(ids[start:stop])
                    for start, stop in itertools.pairwise(offsets)
                ]
            )
        # Encoding prepends a space, so strip it from the first non-control piece.
        non_control_indices = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        has_prefix_space = first_indices < offsets[1:]
        has_prefix_space[has_prefix_space] = self._opens_word[
            ids[first_indices[has_prefix_space]]
        ]
        return pc.if_else(
            has_prefix_space, pc.utf8_replace_slice(texts, 0, 1, ""), texts
        )

    def _repaired(self, ids: np.ndarray) -> str:
        """Decode ids whose byte pieces may form invalid UTF-8, replacing each invalid byte with U+FFFD."""
        data, offsets = arrays.to_bytes(self._surfaces.take(ids))
        runs = itertools.pairwise(offsets[arrays.run_offsets(self._is_byte[ids])])
        text = "".join(
            data[start:stop].tobytes().decode(errors="surrogateescape")
            for start, stop in runs
        )
        return UNDECODED_BYTE.sub("�", text)
