"""Vectorised tokenisation, case folding and substring hashing for batches of texts, using NumPy."""

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
MULTIPLIER = 0x9E3779B97F4A7C15
_CACHED_POWERS = 1 << 19
# All cased characters, and nearly all combining marks, are in the first two Unicode planes.
_CASED_PLANES_END = 0x20000


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that every output bit depends on all input bits."""
    for shift in (32, 29):
        values = (values ^ (values >> shift)) * np.uint64(MULTIPLIER)
    return values ^ (values >> 32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


_cached_powers = cache(_powers)


class SubstringHashes:
    """Polynomial prefix hashes that give the hash of any substring in constant time."""

    def __init__(self, symbols: np.ndarray):
        count = len(symbols) + 1
        powers, self._inverses = (
            (
                _cached_powers(base, _CACHED_POWERS)[:count]
                if count <= _CACHED_POWERS
                else _powers(base, count)
            )
            for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))
        )
        self._sums = np.zeros(count, np.uint64)
        np.cumsum(symbols * powers[1:], out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each substring ``[start, end)``."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table: letters, digits and combining marks map to lower case, all others to zero."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    folded = np.where(np.strings.isalnum(characters), code_points, 0)
    combining_marks = [
        code
        for code in range(_CASED_PLANES_END)
        if unicodedata.category(chr(code))[0] == "M"
    ]
    folded[combining_marks] = combining_marks
    uppercase = np.flatnonzero(np.strings.istitle(characters) & (folded > 0))
    folded[uppercase] = [ord(chr(code).lower()[0]) for code in uppercase]
    return folded


class TokenizedTexts:
    """Concatenated texts, each preceded by a newline. A word is a run of letters, digits and combining marks.

    ``characters`` holds the code points, and ``folded`` their lower-case form with non-word characters set to zero.
    Text ``i`` lies between the newlines at offsets ``borders[i]`` and ``borders[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        decoded = [
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        self.characters = np.frombuffer(
            "\n".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        self.folded = _build_case_fold_table().take(self.characters)
        self.borders = np.cumsum([0, *(len(text) + 1 for text in decoded)])

    @cached_property
    def _edges(self) -> np.ndarray:
        is_word_char = self.folded > 0
        return np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each word in ``characters``."""
        return self._edges[::2]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end offset of each word in ``characters``."""
        return self._edges[1::2]

    @cached_property
    def firsts(self) -> np.ndarray:
        """The number of words before each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.borders)

    @cached_property
    def _substrings(self) -> SubstringHashes:
        return SubstringHashes(self.folded)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return mix_bits(self._substrings.between(self.starts, self.ends))

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least ``length`` characters, and hashes of their prefixes of that length.

        Prefix hashes skip bit mixing, which keeps them distinct from whole-word hashes.
        """
        word_indices = np.flatnonzero(self.ends - self.starts >= length)
        starts = self.starts[word_indices]
        return word_indices, self._substrings.between(starts, starts + length)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def spelled(self, start: int, end: int) -> list[str]:
        """Return the words at indices ``[start, end)`` as lower-case strings."""
        if start >= end:
            return []
        code_points = self.folded[self.starts[start] : self.ends[end - 1]]
        return code_points.tobytes().decode("utf-32-le").replace("\0", " ").split()
