"""Vectorised word handling shared by the text operators.

Texts arrive as Arrow string columns. They are taken in pieces of bounded size, so a very long
text costs time but not memory, and every word becomes a 64-bit hash computed in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
# Bytes that separate words when only letters, digits and non-ASCII characters form words.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

#: Bytes hashed at once; memory is about 40 times this.
PIECE_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32
_random = np.random.default_rng(7)
_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_PLACES = _random.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER_ASCII = bytes(_LOWER.astype(np.uint8))


def encoded(column: pa.Array) -> Iterator[bytes]:
    """Each text as UTF-8; null is empty."""
    for text in column:
        yield (text.as_py() or "").encode("utf-8", "surrogatepass")


def text_groups(texts: Iterator[bytes], limit: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts, together at most ``limit`` bytes or a single longer text."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _hash_piece(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = in_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    mixed = _VALUES[data[inside]] * _PLACES[place & 4095]
    if lengths.max() > 4096:
        mixed *= (2 * (place >> 12) + 1).astype(np.uint64)
    hashes = np.add.reduceat(mixed, firsts)
    hashes ^= hashes >> np.uint64(29)
    return starts, hashes


def placed_words(texts: list[bytes], separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts: where they start in the texts joined by line breaks, their hashes, and the texts' starts.

    A-Z is lower-cased first. Equal words have equal hashes; unequal ones collide with a chance of
    2**-64 a pair. The third array ends with the length of the whole.
    """
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])])
    starts, hashes, begin = [], [], 0
    while begin < len(data):
        end = min(begin + PIECE_BYTES, len(data))
        while end < len(data) and in_word[data[end - 1]]:  # a word is never cut
            end += 1
        some, words = _hash_piece(data[begin:end], in_word)
        starts.append(some + begin)
        hashes.append(words)
        begin = end
    return np.concatenate(starts), np.concatenate(hashes), bounds


def hashed_words(texts: list[bytes], separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, A-Z lower-cased, and where each text's words start.

    The second array has one entry more than there are texts: words ``at[i]:at[i + 1]`` are
    those of text ``i``.
    """
    starts, hashes, bounds = placed_words(texts, separators)
    return hashes, np.searchsorted(starts, bounds)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and how often each occurs."""
    return np.unique(values, return_counts=True)
