"""A byte-level BPE tokenizer loaded from a rank file, and the boundaries at which text can be safely split."""

import base64
import re
from dataclasses import dataclass

import tiktoken

from mailcellar.llm.vocabularies import read_vocabulary

# Standard byte-level BPE pre-tokenization. Possessive quantifiers avoid growing the backtracking stack on long runs.
_PRE_TOKEN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

# Characters with the Unicode White_Space property, which is what \s matches in the pattern above.
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Common ASCII, Arabic, Indic, typographic and East Asian punctuation, and the letters and digits of the Basic
# Multilingual Plane. These classes do not depend on the Unicode version the tokenizer was built with.
_PUNCTUATION = r"!-/:-@\[-`{-~\u060c\u061f\u0964\u2010-\u2027\u3001\u3002\u3008-\u3011\uff01-\uff0f\uff1a-\uff1f"
_LETTER_OR_DIGIT = r"[^\W_\U00010000-\U0010ffff]"

# Whether a position is a safe split point depends only on the preceding character and this many following characters.
CUT_CONTEXT = 2

_CHARS_PER_CALL = 1 << 16


@dataclass(frozen=True)
class BytePairVocabulary:
    """The contents of a rank file: one base64 token and its id per line. Higher ids are free for special tokens."""

    rank_file: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairVocabulary":
        return cls(read_vocabulary(path, "byte_bpe_50k.tiktoken"))

    @property
    def end_of_text(self) -> int:
        """The first unused id, which by convention marks the end of a document."""
        return max(map(int, self.rank_file.split()[1::2])) + 1


class BytePairEncoder:
    """A per-task tokenizer. All input is encoded as ordinary text, so it never emits a special token id."""

    def __init__(self, vocabulary: BytePairVocabulary) -> None:
        entries = vocabulary.rank_file.split()
        ranks = dict(zip(map(base64.b64decode, entries[::2]), map(int, entries[1::2])))
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=_PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> list[int]:
        if len(text) <= _CHARS_PER_CALL:
            return self._encoding.encode_ordinary(text)
        segments = segment_pattern(_CHARS_PER_CALL, shortest_tail=0).findall(text)
        return [
            token
            for segment in segments
            for token in self._encoding.encode_ordinary(segment)
        ]

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode(ids)


def segment_pattern(min_length: int, shortest_tail: int) -> re.Pattern[str]:
    """Build a regex that segments text at pre-token boundaries, so encoding each segment gives the same tokens.

    A pre-token always starts at the last whitespace before a word, at punctuation after a letter or digit, and at a
    digit after a letter. Pre-tokens before such a boundary do not depend on the text after it. A segment ends at the
    first boundary after ``min_length`` characters that leaves at least ``shortest_tail`` characters remaining.
    """
    boundary = f"(?=[{_SPACES}][^{_SPACES}])|(?=[{_PUNCTUATION}])(?<={_LETTER_OR_DIGIT})|(?=[0-9])(?<=[A-Za-z])"
    return re.compile(
        f".{{{min_length}}}.*?(?:{boundary})(?=.{{{shortest_tail}}})|.+", re.DOTALL
    )
