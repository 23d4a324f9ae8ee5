"""Text expressions."""

import math
import unicodedata
from collections import Counter
from functools import cache
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrank.conventions import MISSING_TEXT

# Labels with more equivalent spellings than this are matched by regex instead of an IN list.
MAX_LISTED_SPELLINGS = 16


def or_missing(text: Column | str) -> Column:
    """Replace nulls with the `NA` placeholder."""
    return F.coalesce(text, F.lit(MISSING_TEXT))


def is_blank(column: str) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return F.expr(f"{column} IS NULL OR trim({column}) = ''")


def normalize_nfc(text: Column) -> Column:
    """Normalise text to Unicode NFC with Spark's bundled ICU library, skipping ASCII strings."""
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.char_length(text), normalized).otherwise(
        text
    )


def equals_nfc(column: str, label: str) -> Column:
    """Check whether a column equals `label` under Unicode NFC, without normalising each row."""
    graphemes = []
    for char in unicodedata.normalize("NFC", label):
        if graphemes and unicodedata.combining(char):
            graphemes[-1] += char
        else:
            graphemes.append(char)
    spellings = list(map(_get_equivalent_spellings, graphemes))
    if math.prod(map(len, spellings)) <= MAX_LISTED_SPELLINGS:
        return F.col(column).isin(list(map("".join, product(*spellings))))
    escaped = (
        ["".join(rf"\x{{{ord(c):x}}}" for c in variant) for variant in variants]
        for variants in spellings
    )
    return F.col(column).rlike(
        "^" + "".join(f"(?:{'|'.join(variants)})" for variants in escaped) + r"\z"
    )


@cache
def _get_equivalent_spellings(letter: str) -> list[str]:
    """Return all canonically equivalent spellings of a letter and its combining marks."""
    decomposed = _normalize_nfd(letter)
    alphabet = {
        *decomposed,
        *(
            char
            for char, parts in _get_decomposable_chars()
            if parts.issubset(decomposed)
        ),
    }
    spellings, prefixes = [], [""]
    while prefixes:
        candidates = (prefix + char for prefix in prefixes for char in alphabet)
        prefixes = [
            prefix
            for prefix in candidates
            if Counter(_normalize_nfd(prefix)) <= Counter(decomposed)
        ]
        spellings += [
            prefix for prefix in prefixes if _normalize_nfd(prefix) == decomposed
        ]
    return sorted(spellings)


@cache
def _get_decomposable_chars() -> list[tuple[str, set[str]]]:
    """Return each decomposable character with its NFD components. None exist beyond plane 2."""
    chars = map(chr, range(0x30000))
    return [
        (char, set(_normalize_nfd(char)))
        for char in chars
        if _normalize_nfd(char) != char
    ]


def _normalize_nfd(text: str) -> str:
    return unicodedata.normalize("NFD", text)
