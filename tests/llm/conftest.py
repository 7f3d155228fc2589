from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from floatframe.llm.byte_bpe import ByteBpe
from floatframe.llm.queries import BYTE_BPE_FILE, SENTENCE_PIECE_FILE
from floatframe.llm.sentence_pieces import SentencePieceBpe


def tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="session")
def byte_bpe() -> ByteBpe:
    return ByteBpe(tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sentence_pieces() -> SentencePieceBpe:
    return SentencePieceBpe(tokenizer_path(SENTENCE_PIECE_FILE))


@pytest.fixture(scope="session")
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(SENTENCE_PIECE_FILE))
