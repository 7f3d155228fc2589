"""A byte-level BPE tokenizer that separates pre-tokenization from merging, so merges run once per unique pre-token."""

from __future__ import annotations

import itertools
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from floatframe.llm import arrays
from floatframe.llm.arrays import TokenizedTexts
from floatframe.llm.merge_rounds import MergeTable

LETTER, NUMBER, OTHER, BLANK = range(4)
# A sample character for each character class except whitespace.
CHAR_CLASS_EXAMPLES = {LETTER: "a", NUMBER: "1", OTHER: "!"}
# Contraction suffixes that the byte-level regex keeps attached to the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
SPACE, APOSTROPHE = b" '"
UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(key) for key in UNSUPPORTED_OPTIONS)
        and not any(
            token[key]
            for token in config["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        )
    )


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode mapping. Bytes outside the alphabet get consecutive code points from 256."""
    alphabet = set(ByteLevel.alphabet())
    extra_code_points = itertools.count(256)
    return [
        chr(byte) if chr(byte) in alphabet else chr(next(extra_code_points))
        for byte in range(256)
    ]


class ByteBpe:
    """Produces the same token ids as ``tokenizers`` with ``add_special_tokens=False``.

    Special tokens that appear in the text map to their own ids. The tokenizer file is read once and its lookup tables
    are serialized with the tasks, so executors do not need access to the file.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer with the standard split and no normalizer"
            )
        vocab = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._merges = MergeTable(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )
        self._byte_ids = np.array(
            [vocab[character] for character in _byte_characters()], np.int32
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(
            map(str.encode, self._special_ids), key=len, reverse=True
        )
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._ascii_kinds = bytes(self._kind(chr(code)) for code in range(128)).ljust(
            256, b"\0"
        )

    def _kind(self, character: str) -> int:
        """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
        split = self._splitter.pre_tokenize_str
        return next(
            (
                char_class
                for char_class, example in CHAR_CLASS_EXAMPLES.items()
                if len(split(example + character)) == 1
            ),
            BLANK,
        )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_spans = itertools.pairwise(offsets.tolist()) if self._special else ()
        spans = [
            match.span()
            for start, stop in text_spans
            for match in self._special.finditer(data.data, start, stop)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character that contains it."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._ascii_kinds), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        starts = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
        characters = arrays.from_bytes(data[non_ascii], starts).dictionary_encode()
        class_lookup = np.array(
            [self._kind(char) for char in characters.dictionary.to_pylist()], np.uint8
        )
        char_classes[non_ascii] = np.repeat(
            class_lookup[characters.indices.to_numpy()], np.diff(starts)
        )
        return char_classes

    def pre_tokens(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into pre-tokens, matching the ``ByteLevel`` regex. Merges never cross pre-token boundaries."""
        data, offsets = arrays.to_bytes(texts)
        char_classes = self._kinds(data)
        special_spans = self._special_spans(data, offsets)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[offsets] = hard_boundaries[special_spans.ravel()] = True
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word. If it is a space, attach it to the word.
        is_whitespace = char_classes == BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
        )
        boundaries[last_whitespace + 1] = data[last_whitespace] != SPACE
        while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation
        boundaries[last_whitespace] = True

        apostrophes = np.flatnonzero((data == APOSTROPHE) & boundaries[:-1])
        for suffix in CONTRACTIONS:
            starts = apostrophes
            for step, byte in enumerate(suffix, 1):
                starts = starts[~hard_boundaries[starts + step]]
                starts = starts[data[starts + step] == byte]
            boundaries[starts + 1] = False
            boundaries[starts + 1 + len(suffix)] = True

        boundaries[
            arrays.concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return arrays.cut(data, offsets, boundaries)

    def ids(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids for each pre-token."""
        data, offsets = arrays.to_bytes(pre_tokens)
        merged = arrays.to_lists(*self._merges.apply(self._byte_ids[data], offsets))
        special_idx = pc.index_in(
            pre_tokens, pa.array(list(self._special_ids), pre_tokens.type)
        )
        if special_idx.null_count == len(special_idx):
            return merged
        return pc.coalesce(
            pa.array([[id_] for id_ in self._special_ids.values()], merged.type).take(
                special_idx
            ),
            merged,
        )
