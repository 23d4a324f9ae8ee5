"""Load public tokenizers from their vocabulary files."""

import base64
import os
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from payrank.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory`, which defaults to the `TOKENIZER_DIR` env variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise InputError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return Path(directory, name)


def load_tiktoken_encoding(
    path: str | Path, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a tiktoken encoding from a rank file, without special tokens."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        str(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a tokenizer from its JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
