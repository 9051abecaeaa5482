from __future__ import annotations

import os

import pytest
import tiktoken

from kinwalk.llm.queries import RANK_FILE
from kinwalk.llm.vocabulary import read_rank_file

# Pre-tokenization regex published with the vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def tokens() -> list[bytes]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="session")
def plain_encode(tokens):
    """Return an independent reference encoder (tiktoken) for the same vocabulary."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
