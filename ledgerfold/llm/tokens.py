"""Token counts by published tokenizers, whose vocabulary files travel with the tasks."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator, Sized
from dataclasses import dataclass, field
from functools import cached_property, partial
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column

from ledgerfold.llm.frames import apply_text_udf

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# How byte-level BPE splits a text before it merges; rank files do not state it themselves.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_RUN_LENGTH = 16_384

Encoder = Callable[[str], Sized]


def _load_tiktoken_encoder(vocabulary: bytes) -> Encoder:
    lines = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _load_huggingface_encoder(vocabulary: bytes) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return partial(tokenizer.encode, add_special_tokens=False)


def _load_sentencepiece_encoder(vocabulary: bytes) -> Encoder:
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary).encode


_ENCODER_LOADERS = {
    ".tiktoken": _load_tiktoken_encoder,
    ".json": _load_huggingface_encoder,
    ".model": _load_sentencepiece_encoder,
}


def _split_long_runs(text: str) -> Iterator[str]:
    """The text, cut only where it would hand a tokenizer one enormous word or gap."""
    start = 0
    for end in range(_MAX_RUN_LENGTH, len(text), _MAX_RUN_LENGTH):
        block = text[end - _MAX_RUN_LENGTH : end]
        if len(block.split(maxsplit=1)) < 2:
            yield text[start:end]
            start = end
    yield text[start:]


@dataclass(frozen=True)
class Tokenizer:
    """A tiktoken rank file, a ``tokenizers`` JSON file or a SentencePiece model."""

    file_name: str
    vocabulary: bytes = field(repr=False)

    @classmethod
    def load(
        cls, file_name: str = DEFAULT_VOCABULARY, folder: str | None = None
    ) -> Tokenizer:
        """Read a vocabulary from a local ``folder``, by default the one in ``TOKENIZER_DIR``."""
        folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
        if not folder:
            raise ValueError(
                f"name the folder that holds {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        if Path(file_name).suffix not in _ENCODER_LOADERS:
            raise ValueError(
                f"{file_name} ends in none of {', '.join(_ENCODER_LOADERS)}"
            )
        return cls(file_name, Path(folder, file_name).read_bytes())

    @property
    def version(self) -> str:
        """The file's name and a digest of its contents, so that a changed file is a new version."""
        return f"{self.file_name}@{hashlib.sha256(self.vocabulary).hexdigest()[:12]}"

    def count(self, text: Column | str = "text") -> Column:
        """The number of tokens in each whole text; 0 for null.

        The strings of special tokens are ordinary text. A word or a gap of over 16,384 characters
        may be counted in parts of that length, as merging takes quadratic time.
        """
        return apply_text_udf(self._count, "bigint", text)

    def _count(self, text: bytes) -> int:
        return sum(
            len(self._encoder(part))
            for part in _split_long_runs(text.decode(errors="replace"))
        )

    @cached_property
    def _encoder(self) -> Encoder:
        return _ENCODER_LOADERS[Path(self.file_name).suffix](self.vocabulary)
