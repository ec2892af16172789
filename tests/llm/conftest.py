import base64

import pytest
import tiktoken

from mailcellar.llm.byte_pairs import BytePairVocabulary

# The pre-tokenization regex published with the vocabulary.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def vocabulary():
    return BytePairVocabulary.load()


@pytest.fixture(scope="session")
def encode_whole(vocabulary):
    """Return a reference tiktoken encoder that tokenizes a text without chunking."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "whole", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
