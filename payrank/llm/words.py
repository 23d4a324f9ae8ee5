"""Splitting a task's texts into words.

A *word rule* is a byte translation table that turns everything between words into spaces. Rules
change ASCII only, so they can work on UTF-8 bytes and never move a position.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def _make_translation_table(separators: bytes) -> bytes:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Words are whatever stands between ASCII white space.
WHITESPACE_WORD_RULE = _make_translation_table(string.whitespace.encode())

# Words are runs of ASCII letters, digits and any characters beyond ASCII.
ALPHANUMERIC_WORD_RULE = _make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)

# The same without digits.
ALPHABETIC_WORD_RULE = _make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)


def as_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array, rule: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in order, with A-Z in lower case, and how many each text has."""
    # Arrow would find an empty word in an empty text, but finds none in a null.
    spaced = [text.translate(rule).strip() or None for text in as_bytes(texts)]
    lists = pc.ascii_split_whitespace(pa.array(spaced, pa.binary()).view(pa.string()))
    counts = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().dictionary_encode(), counts


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    if pa.types.is_dictionary(words.type):
        return hash_words(words.dictionary)[words.indices.to_numpy()]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes(words)), np.uint64).view(
        np.int64
    )


def find_word_spans(text: str, rule: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of one text starts and ends."""
    spaced = np.frombuffer(text.encode().translate(rule), np.uint8)
    in_word = spaced[spaced & 0xC0 != 0x80] != ord(" ")
    (edges,) = np.diff(in_word, prepend=False, append=False).nonzero()
    return edges[::2], edges[1::2]
