"""Tokenizers for three common vocabulary file formats. Each file is read once and serialized with the job."""

import base64
import os
import re
from abc import ABC, abstractmethod
from dataclasses import astuple, dataclass, field
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

from sheetlake.functions.text import WHITE_SPACE

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Common names for the end-of-text token.
END_MARKERS = ("<|endoftext|>", "<|end_of_text|>", "</s>")

# The lookahead leaves the last space of a run for the next word. It requires a backtracking regex engine, which is
# half as fast and overflows on long runs. Pre-splitting the text at those positions produces the same tokens.
_WITHOUT_LOOK_AHEAD = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")
_LAST_OF_SEVERAL_SPACES = re.compile(
    f"[{WHITE_SPACE}]([{WHITE_SPACE}])[^{WHITE_SPACE}]"
)


@dataclass(frozen=True)
class Vocabulary(ABC):
    """Base class for tokenizers built from the contents of a vocabulary file."""

    content: bytes = field(repr=False)

    @staticmethod
    def load(path: str | None = None) -> "Vocabulary":
        """Load a .tiktoken, .json or .model file. Defaults to `DEFAULT_FILE` in $TOKENIZER_DIR."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        classes_by_suffix = {
            ".tiktoken": RankFile,
            ".json": TokenizerFile,
            ".model": SentencePieceModel,
        }
        if file.suffix not in classes_by_suffix:
            raise ValueError(
                f"{file} must end in one of {', '.join(classes_by_suffix)}."
            )
        return classes_by_suffix[file.suffix](file.read_bytes())

    def __reduce__(self) -> tuple:
        """Pickle only the dataclass fields; each worker builds the tokenizer once and reuses it across tasks."""
        return _get_cached_vocabulary, (type(self), *astuple(self))

    @property
    @abstractmethod
    def end_of_text(self) -> int:
        """The end-of-text token ID, or the first unused ID if the file does not define one."""

    @property
    @abstractmethod
    def size(self) -> int:
        """The vocabulary size, including `end_of_text`."""

    @abstractmethod
    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs, treating special tokens as ordinary text."""

    @abstractmethod
    def decode(self, ids: np.ndarray | list[int]) -> str:
        """Decode token IDs to text. The round trip is lossless unless the tokenizer normalizes its input."""

    @abstractmethod
    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each token, both in ascending order.

        A character split across several tokens is included in each of their spans.
        """


@dataclass(frozen=True)
class RankFile(Vocabulary):
    """Byte-level BPE with one base64 token and its ID per line. The split `pattern` is not stored in the file."""

    pattern: str = SPLIT_PATTERN

    @property
    def end_of_text(self) -> int:
        return self._encoding.eot_token

    @property
    def size(self) -> int:
        return self._encoding.n_vocab

    def encode(self, text: str) -> np.ndarray:
        space_matches = (
            _LAST_OF_SEVERAL_SPACES.finditer(text)
            if self.pattern == SPLIT_PATTERN
            else ()
        )
        split_offsets = [0, *(match.start(1) for match in space_matches), len(text)]
        encode = self._encoding.encode_to_numpy
        return np.concatenate(
            [
                encode(text[start:end], disallowed_special=())
                for start, end in pairwise(split_offsets)
            ]
        )

    def decode(self, ids: np.ndarray | list[int]) -> str:
        return self._encoding.decode(list(map(int, ids)))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids, (char_counts, starts_mid_char) = self.encode(text), self._characters
        lengths = char_counts[ids]
        ends = np.cumsum(lengths)
        return ends - lengths - starts_mid_char[ids], ends

    def _ranks(self) -> dict[bytes, int]:
        lines = (line.split() for line in self.content.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = self._ranks()
        pattern = _WITHOUT_LOOK_AHEAD if self.pattern == SPLIT_PATTERN else self.pattern
        special_tokens = {END_MARKERS[0]: max(ranks.values()) + 1}
        return tiktoken.Encoding(
            "ranks",
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def _characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup arrays by token ID: how many characters start in the token, and whether it starts mid-character."""
        char_counts, starts_mid_char = np.zeros((2, self.size), np.int64)
        for token, rank in self._ranks().items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            char_counts[rank], starts_mid_char[rank] = is_continuation.count(
                False
            ), any(is_continuation[:1])
        return char_counts, starts_mid_char


class TokenizerFile(Vocabulary):
    """A tokenizer in the `tokenizers` library's JSON format, with truncation and padding disabled."""

    @cached_property
    def end_of_text(self) -> int:
        marker_ids = (
            token_id
            for token_id in map(self._tokenizer.token_to_id, END_MARKERS)
            if token_id is not None
        )
        return next(marker_ids, self._tokenizer.get_vocab_size())

    @cached_property
    def size(self) -> int:
        return max(self._tokenizer.get_vocab_size(), self.end_of_text + 1)

    def encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def decode(self, ids: np.ndarray | list[int]) -> str:
        return self._tokenizer.decode(list(map(int, ids)))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return _widen_empty_spans(
            self._tokenizer.encode(text, add_special_tokens=False).offsets, len(text)
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


class SentencePieceModel(Vocabulary):
    """A SentencePiece model."""

    @property
    def end_of_text(self) -> int:
        return (
            self._model.eos_id()
            if self._model.eos_id() >= 0
            else self._model.vocab_size()
        )

    @property
    def size(self) -> int:
        return max(self._model.vocab_size(), self.end_of_text + 1)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.uint32)

    def decode(self, ids: np.ndarray | list[int]) -> str:
        return self._model.decode(list(map(int, ids)))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return _widen_empty_spans(
            self._model.encode_as_offset_mapping(text)["offsets"], len(text)
        )

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)


@lru_cache(maxsize=4)
def _get_cached_vocabulary(kind: type[Vocabulary], *fields: object) -> Vocabulary:
    return kind(*fields)


def _widen_empty_spans(
    offsets: list[tuple[int, int]], text_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Widen the zero-width spans that some tokenizers emit for an added space or a character's leading bytes."""
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    starts = np.minimum(np.maximum.accumulate(starts), text_length - 1)
    return starts, np.maximum.accumulate(np.maximum(ends, starts + 1))
