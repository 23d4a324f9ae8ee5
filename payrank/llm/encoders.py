"""Encode texts as token ids, packed per text as little-endian 32-bit integers."""

import re
from collections.abc import Callable
from functools import partial
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Memory limit for each task's cache of words and their token ids. The cache holds the first words
# seen, which are mostly the common ones, and never evicts.
REMEMBERED_BYTES = 32 * 2**20

_LETTERS = "".join(filter(re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]").match, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = f" It's  two\tLines,\n\nwith 12 spaces... {_LETTERS}{_PUNCTUATION} "

Encoder = Callable[[pa.Array], pa.Array]


def packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}i", *ids)


def build_encoder(tokenizer: Tokenizer, word_by_word: bool) -> Encoder:
    """Return a function that encodes texts as packed token ids, without special tokens.

    `word_by_word` produces the same ids several times faster, but requires a tokenizer that ignores
    case and whitespace and splits punctuation from letters. This is validated on a probe text, and
    a mismatch raises `ValueError`.
    """
    encode_full = partial(_encode_texts, tokenizer)
    encode = _WordEncoder(tokenizer) if word_by_word else encode_full
    probe = pa.array([_PROBE_TEXT])
    if encode(probe) != encode_full(probe):
        raise ValueError(
            "a tokenizer that heeds case or white space cannot go word by word"
        )
    return encode


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array([packed(encoding.ids) for encoding in encodings], pa.binary())


class _WordEncoder:
    """Encodes each distinct word once, regardless of case and trailing punctuation."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.spelling = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        unique_words = words.dictionary
        is_plain = pc.match_substring_regex(
            unique_words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        base_words = pc.if_else(
            is_plain,
            pc.utf8_lower(pc.ascii_rtrim(unique_words, _PUNCTUATION)),
            unique_words,
        )
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(unique_words, _LETTERS), "")
        part_ids = self._ids_of(
            pa.concat_arrays([base_words, suffixes]).dictionary_encode()
        )
        ids = pc.binary_join_element_wise(
            part_ids[: len(unique_words)], part_ids[len(unique_words) :], b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        )

    def _ids_of(self, words: pa.DictionaryArray) -> pa.Array:
        unique_words = words.dictionary
        cache_size = len(self.known_words)
        match_indices = pc.index_in(self.known_words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[match_indices.drop_null()] = np.flatnonzero(
            match_indices.is_valid()
        )
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = cache_size + np.arange(len(new_words))
        ids = pa.concat_arrays([self.known_ids, self._encode_words(new_words)])
        if self.known_words.nbytes + new_words.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices[words.indices])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode Latin-letter words directly with the model, and others with the full tokenizer.

        Normalization and pre-tokenization take three quarters of a tokenizer's time, and are
        precomputed for these letters.
        """
        is_latin = pc.match_substring_regex(words, f"^[{_LETTERS}]+$")
        latin_text = " ".join(words.filter(is_latin).to_numpy(zero_copy_only=False))
        token_lists = map(
            self.tokenizer.model.tokenize, latin_text.translate(self.spelling).split()
        )
        ids = np.empty(len(words), object)
        ids[is_latin] = np.fromiter(
            (packed([token.id for token in tokens]) for tokens in token_lists), object
        )
        ids[pc.invert(is_latin)] = _encode_texts(
            self.tokenizer, words.filter(pc.invert(is_latin))
        )
        return pa.array(ids, pa.binary())

    def _prepared(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer is not None:
            letter = "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
        return letter
