"""Normalise and pre-tokenize texts into the words that a tokenizer's merges are applied to.

The `tokenizers` library defines this step, so its Unicode tables remain authoritative. Because it
is slow, texts are first split into pieces at boundaries that no word can span, and pieces made of
plain letters are translated with a lookup table of the library's output for each letter.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import tokenizers

from rowferry.llm.arrays import flatten_bytes, pack_binary

# The letters of the Latin, Greek and Cyrillic scripts. None of them combines with its neighbours.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# The possible final bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_END_BYTES = bytes(
    [*range(0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
)
# Surrogates never occur in valid text, so they are safe placeholders for special tokens.
_SURROGATES = range(0xD800, 0xE000)
_PROBE_TEXT = "It's  a\tTest,\n of 12 wördsÉ.\nCamelCase\nAnd\n\nso-on!? \n"


class WordSplitter:
    """Applies the normaliser and pre-tokenizer defined by the tokenizer JSON in `steps`."""

    def __init__(self, steps: str, specials: Sequence[str]):
        tokenizer = tokenizers.Tokenizer.from_str(steps)
        if tokenizer.pre_tokenizer is None:
            raise ValueError("this tokenizer does not split texts into words")
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        # Map each special token to a single-character placeholder word.
        self.stand_ins = {
            token: chr(_SURROGATES[i]) for i, token in enumerate(specials)
        }
        longest_first = sorted(specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._signs = "".join(set(string.punctuation).difference(*specials)).encode()
        # Exclude letters whose normalised form contains non-letters, such as the dotted capital I.
        plain_letters = "".join(
            letter for letter in _LETTERS if len(self._split(f"a{letter}a")) == 1
        )
        self._plain = re.compile(f" ?[{plain_letters}]+")
        self._spellings = {
            ord(char): "".join(self._split(char)) for char in f" {plain_letters}"
        }

    def check(self) -> None:
        """Raise ValueError if a probe text yields different words piece by piece than as a whole."""
        text = "".join([_PROBE_TEXT, _LETTERS, " ", *self.stand_ins])
        pieces, _ = self.pieces(pa.array([text]))
        if [word for words in self.words(pieces) for word in words] != self._split(
            text
        ):
            raise ValueError(
                "this tokenizer's words are not runs of letters, digits or signs"
            )

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pieces of all texts in order, and the offsets delimiting each text's pieces.

        A piece ends before whitespace, between a letter and punctuation, and after a single LF.
        """
        data, offsets = flatten_bytes(texts)
        is_letter = _bytes_isin(data, string.ascii_letters.encode())
        # No two-byte character from U+00C0 onwards is whitespace.
        is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
        ends_non_space = ~_bytes_isin(data, _WHITESPACE_END_BYTES) | np.roll(
            is_two_byte_lead, 1
        )
        is_newline = data == ord("\n")

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ends_non_space[:-1] & ((data == ord(" ")) | is_newline)[1:]
        is_boundary[2:-1] |= (
            ends_non_space[:-2] & is_newline[1:-1] & (is_letter | is_two_byte_lead)[2:]
        )
        is_boundary[1:-1] |= is_letter[:-1] & _bytes_isin(data, self._signs)[1:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_binary(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def words(self, pieces: pa.Array) -> list[list[str]]:
        """Return the normalised words of each piece."""
        is_plain = self._plain.fullmatch
        translation_table = self._spellings
        texts = pieces.to_numpy(zero_copy_only=False)
        return [
            [t.translate(translation_table)] if is_plain(t) else self._split(t)
            for t in texts
        ]

    def _split(self, text: str) -> list[str]:
        words = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                words.append(self.stand_ins[part])
            else:
                words += [word for word, _ in self._pre_tokenize(self._normalize(part))]
        return words


def _bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values)).take(data)
