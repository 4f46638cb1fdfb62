"""A common interface to public tokenizer vocabularies. None is trained or bundled here."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

from starwharf.llm.words import to_list_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A SentencePiece vocabulary with byte fallback, and a multilingual byte-level vocabulary.
DEFAULT_TOKENIZER_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

# Pre-tokenization pattern, applied before the BPE merges of a tiktoken rank file.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary(NamedTuple):
    """An encoder that tokenizes each word with a leading space, and a byte-fallback flag per token."""

    encode: Callable[[list[str]], pa.ListArray]
    is_fallback: np.ndarray


def read_tokenizer_files(
    filenames: Sequence[str], tokenizer_dir: str | None = None
) -> list[tuple[str, bytes]]:
    """Return each file's suffix and content from a local directory, by default ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder of the vocabulary files, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    paths = [Path(tokenizer_dir, name) for name in filenames]
    if not paths or any(path.suffix not in _LOADERS for path in paths):
        raise ValueError(
            f"Name one or more vocabulary files that end in {' or '.join(_LOADERS)}."
        )
    return [(path.suffix, path.read_bytes()) for path in paths]


def load(suffix: str, content: bytes) -> Vocabulary:
    """Load the vocabulary from a file returned by :func:`read_tokenizer_files`."""
    return _LOADERS[suffix](content)


def _load_sentencepiece(content: bytes) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(words: list[str]) -> pa.ListArray:
        return pa.array(model.encode(words, num_threads=1), pa.list_(pa.int32()))

    token_ids = list(range(len(model)))
    return Vocabulary(
        encode, np.logical_or(model.is_byte(token_ids), model.is_unknown(token_ids))
    )


def _load_tiktoken(content: bytes) -> Vocabulary:
    """Load a byte-level vocabulary, treating tokens that are not valid UTF-8 as byte fallback."""
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    is_fallback = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
    # Words never contain a newline, so as a special token it lets one call encode words separately.
    separator_id = len(is_fallback)
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={"\n": separator_id},
    )

    def encode(words: list[str]) -> pa.ListArray:
        text = "".join([f" {word}\n" for word in words])
        tokens = np.array(encoding.encode(text, allowed_special="all"), np.int32)
        tokens_per_word = (
            np.diff(np.flatnonzero(tokens == separator_id), prepend=-1) - 1
        )
        return to_list_array(tokens[tokens != separator_id], tokens_per_word)

    return Vocabulary(encode, is_fallback)


_LOADERS = {".model": _load_sentencepiece, ".tiktoken": _load_tiktoken}
