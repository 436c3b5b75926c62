"""Tokenizer fixtures: the package's BPE codec and a tiktoken reference encoder with the same vocabulary."""

import pytest
import tiktoken

from tabfit.llm.bpe import PRE_TOKEN_PATTERN, BytePairCodec


@pytest.fixture
def codec() -> BytePairCodec:
    return BytePairCodec.from_ranks()


@pytest.fixture(scope="session")
def tiktoken_ids():
    ranks = {
        token: rank
        for rank, token in enumerate(BytePairCodec.from_ranks().tokens.to_pylist())
    }
    return tiktoken.Encoding(
        "own",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary
