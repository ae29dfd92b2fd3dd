"""A common interface for computing token character offsets across three tokenizer file formats.

Tokenizers are serialized as their file contents, so executors need no access to the file. Each task builds its encoder.
"""

import base64
import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import sentencepiece
import tiktoken
import tokenizers

VOCABULARY_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@dataclass
class Tokenizer(ABC):
    """Base class for tokenizers backed by the raw ``content`` of a vocabulary file."""

    content: bytes

    def __reduce__(self) -> tuple:
        """Pickle only the dataclass fields: the cached encoder is large and loses some settings when pickled."""
        return type(self), astuple(self)

    @staticmethod
    def load(path: str | None = None, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a tokenizer from ``path``, or from the default vocabulary in ``TOKENIZER_DIR`` if no path is given.

        ``.json`` is a Hugging Face tokenizer and ``.model`` a SentencePiece model. Any other file is read as tiktoken
        ranks, which require the split ``pattern`` they were trained with.
        """
        if path is None and VOCABULARY_FOLDER_VARIABLE not in os.environ:
            raise ValueError(
                f"Give the path of a vocabulary or set {VOCABULARY_FOLDER_VARIABLE}"
            )
        file = Path(
            path or Path(os.environ[VOCABULARY_FOLDER_VARIABLE], DEFAULT_VOCABULARY)
        )
        if file.suffix == ".json":
            return JsonTokenizer(file.read_bytes())
        if file.suffix == ".model":
            return SentencePieceTokenizer(file.read_bytes())
        return RankTokenizer(file.read_bytes(), pattern)

    @abstractmethod
    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. Tokens that share a character's bytes all span it.

        The text is not truncated, no special tokens are added, and special token strings are encoded as plain text.
        """


@dataclass
class RankTokenizer(Tokenizer):
    """Byte-level BPE from a tiktoken rank file."""

    pattern: str = SPLIT_PATTERN

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        entries = self.content.split()
        return dict(zip(map(base64.b64decode, entries[::2]), map(int, entries[1::2])))

    @cached_property
    def _encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _shapes(self) -> np.ndarray:
        """Per token: the number of characters that start in it, and whether it begins with a UTF-8 continuation byte."""
        continuation_bytes = bytes(range(0x80, 0xC0))
        token_stats = np.zeros((2, max(self._ranks.values()) + 1), np.int64)
        ranks = list(self._ranks.values())
        token_stats[0, ranks] = [
            len(token.translate(None, continuation_bytes)) for token in self._ranks
        ]
        token_stats[1, ranks] = [
            token[0] in continuation_bytes for token in self._ranks
        ]
        return token_stats

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text into token ids, treating special token strings as plain text."""
        try:
            return self._encoder.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's pre-tokenizer fails on a million consecutive spaces. Splitting here yields the same tokens.
            pieces = regex.findall(self.pattern, text)
            return np.concatenate(
                [
                    self._encoder.encode_to_numpy(piece, disallowed_special=())
                    for piece in pieces
                ]
            )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        char_counts, starts_mid_char = self._shapes.take(self.encode(text), axis=1)
        ends = char_counts.cumsum()
        return ends - char_counts - starts_mid_char, ends


class JsonTokenizer(Tokenizer):
    """A Hugging Face tokenizer with any configured truncation and padding disabled."""

    @cached_property
    def _encoder(self) -> tokenizers.Tokenizer:
        encoder = tokenizers.Tokenizer.from_buffer(self.content)
        encoder.no_truncation()
        encoder.no_padding()
        encoder.encode_special_tokens = True
        # Disable post-processors, which may trim whitespace from token offsets.
        encoder.post_processor = tokenizers.processors.Sequence([])
        return encoder

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return _expand_zero_width_offsets(
            self._encoder.encode(text, add_special_tokens=False).offsets, len(text)
        )


class SentencePieceTokenizer(Tokenizer):
    """A SentencePiece model."""

    @cached_property
    def _encoder(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return _expand_zero_width_offsets(
            self._encoder.encode(text, return_type="offset_mapping")["offsets"],
            len(text),
        )


def _expand_zero_width_offsets(
    offsets: Sequence[tuple[int, int]], text_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each zero-width token, such as a leading byte or inserted space, to span the character at its offset."""
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    starts = np.minimum(starts, text_length - 1)
    return starts, np.maximum(ends, starts + 1)
