"""Vectorised 64-bit hashes of words, word shingles and byte strings.

Everything here depends on content alone, so all tasks, runs and machines agree.
"""

from __future__ import annotations

import functools

import numpy as np

#: The bytes that separate words: tab to carriage return, and space.
SPACES = b"\t\n\x0b\x0c\r "
#: Long texts are hashed in blocks of about this many bytes, cut between words.
BLOCK = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15
_SEEDS = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256 + 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES, MULTIPLIERS = _SEEDS[:256], _SEEDS[256:]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _words_of_block(block: bytes, first: int | None) -> np.ndarray:
    a = np.frombuffer(block, np.uint8)
    gaps = np.concatenate(([True], _IS_SPACE[a], [True]))
    bounds = np.flatnonzero(gaps[1:] != gaps[:-1])
    start, end = bounds[::2], bounds[1::2]
    if first:
        end = np.minimum(end, start + first)
    up, down = _powers(1 << max(12, (len(a)).bit_length()))
    sums = np.zeros(len(a) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[a] * up[: len(a)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(text: bytes, first: int | None = None) -> np.ndarray:
    """A hash for each word, in order; of its first ``first`` bytes only if given."""
    parts, start = [], 0
    while start < len(text):
        end = start + BLOCK
        while end < len(text) and text[end] not in SPACES:
            end += 1
        parts.append(_words_of_block(text[start:end], first))
        start = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


#: A-Z in lower case, other ASCII but digits and lower-case letters as spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def plain_words(text: bytes | None, first: int | None = None) -> np.ndarray:
    """A hash for each run of letters and digits, whatever its case (of A-Z) and the
    punctuation around it; of its first ``first`` bytes only if given."""
    return word_hashes((text or b"").translate(_PLAIN), first)


def runs_of(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, or one of all of them if they are fewer."""
    n = min(width, len(words))
    if not n:
        return words
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs += words[i : len(words) - n + 1 + i] * MULTIPLIERS[i]
    return mix(runs)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words, with A-Z in lower case. A
    text of fewer words gives one hash of all of them; one without words gives none."""
    return np.unique(runs_of(word_hashes((text or b"").lower()), width))


def byte_values(text: bytes) -> np.ndarray:
    """A random number for each byte."""
    return _BYTE_VALUES[np.frombuffer(text, np.uint8)]
