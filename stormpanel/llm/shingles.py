"""Word-shingle sets of whole texts as sorted 63-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_ORDER = np.random.default_rng(12).integers(1, 2**63, WORDS + 1, dtype=np.uint64) | np.uint64(1)


def powers(base: int, count: int) -> np.ndarray:
    """The first `count` powers of `base`, modulo 2 to the 64th."""
    steps = np.full(count, base % 2**64, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def mixed(x: np.ndarray) -> np.ndarray:
    """63-bit hashes of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return (x ^ (x >> np.uint64(31))) >> np.uint64(1)  # 63 bits: signed and unsigned order agree


def hashed_words(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the UTF-8 texts, and where each text's words start, with the end; ASCII white space ends words."""
    data = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = change[::2], change[1::2]
    # A word's hash is a difference of running sums of byte codes times powers, shifted back to power 0.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)))])
    words = mixed((sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 2**64), len(data))[starts])
    bounds = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
    return words, np.searchsorted(starts, bounds + 1)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of WORDS words, A-Z in lower case; words end at ASCII white space.

    A text with fewer words has its whole sequence as one shingle, and one without words an empty set.
    """
    words, bounds = hashed_words([t.encode().lower() for t in texts])  # bytes.lower changes A-Z only
    first = bounds.tolist()
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for i in range(WORDS):
        runs += words[i:i + len(runs)] * _ORDER[i]
    runs = mixed(runs)
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= WORDS:
            out.append(np.unique(runs[a:b - WORDS + 1]))
        elif b > a:
            whole = np.append(words[a:b] * _ORDER[:b - a], _ORDER[WORDS:] * np.uint64(b - a))
            out.append(mixed(whole.sum(keepdims=True)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
