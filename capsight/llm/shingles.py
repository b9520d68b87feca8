"""Sets of word shingles as 64-bit hashes, for many texts at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: A random 64-bit value per byte; A-Z share those of a-z.
_BYTES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Each value scrambled so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in order, and where each text's words begin (with the end as last item).

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    flat = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = _SPACE[flat]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    # The sum of byte values times powers of an odd base, from one running sum for all words.
    powers = np.full(len(flat) + 1, _BASE)
    powers[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    inverses = np.full(len(flat) + 1, _INVERSE)
    inverses[:1] = 1
    np.multiply.accumulate(inverses, out=inverses)
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(_BYTES[flat] * powers[:-1], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The distinct ``words``-word shingles of each text, sorted; a shorter text is one shingle, one without words none."""
    hashes, begins = word_hashes(texts)
    joined = hashes.copy()
    for k in range(1, min(words, len(hashes))):
        joined[:-k] = joined[:-k] * _BASE + hashes[k:]
    joined = mixed(joined)
    found = []
    for a, b in zip(begins[:-1], begins[1:]):
        if b - a >= words:
            found.append(np.unique(joined[a : b - words + 1]))
        elif b > a:
            whole = int(b - a)
            for word in hashes[a:b].tolist():
                whole = (whole * int(_BASE) + word) % (1 << 64)
            found.append(mixed(np.array([whole], np.uint64)))
        else:
            found.append(hashes[:0])
    return found
