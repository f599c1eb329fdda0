"""A common interface for public tokenizer vocabularies: tiktoken rank files and SentencePiece models."""

import base64
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import sentencepiece
import tiktoken

# Pre-tokenization pattern for byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so longer words are encoded in chunks of this many characters.
_MAX_PART_LENGTH = 500


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer and a mask of its fallback tokens, which hold raw bytes instead of whole characters."""

    encode_each: Callable[[list[str]], list[list[int]]]
    is_fallback: np.ndarray

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word as if preceded by a space; return the flattened token ids and the token count per word."""
        encoded = self.encode_each([word[:_MAX_PART_LENGTH] for word in words])
        for word, tokens in zip(words, encoded, strict=True):
            if len(word) > _MAX_PART_LENGTH:
                tail_chunks = [
                    word[start : start + _MAX_PART_LENGTH]
                    for start in range(_MAX_PART_LENGTH, len(word), _MAX_PART_LENGTH)
                ]
                tokens.extend(chain.from_iterable(self.encode_each(tail_chunks)))
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )


def load_vocabulary(name: str, content: bytes) -> Vocabulary:
    """Load ``content`` as a tiktoken rank file if ``name`` ends in .tiktoken, otherwise as a SentencePiece model."""
    if name.endswith(".tiktoken"):
        ranks = {
            base64.b64decode(line.partition(b" ")[0]): int(line.split()[-1])
            for line in content.splitlines()
        }
        encoding = tiktoken.Encoding(
            name, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        is_partial_utf8 = np.zeros(max(ranks.values()) + 1, bool)
        is_partial_utf8[
            [
                rank
                for token, rank in ranks.items()
                if token.decode(errors="ignore").encode() != token
            ]
        ] = True
        return Vocabulary(
            lambda words: [encoding.encode_ordinary(f" {word}") for word in words],
            is_partial_utf8,
        )
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_fallback = np.array(
        [model.is_byte(token) or model.is_unknown(token) for token in range(len(model))]
    )
    return Vocabulary(lambda words: model.encode(words, num_threads=1), is_fallback)
