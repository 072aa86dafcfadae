"""Word and shingle fingerprints of whole texts, computed for many texts at once with NumPy.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  Those are single bytes in UTF-8, so words are found on the encoded bytes.
Each word gets a 64-bit polynomial fingerprint of its bytes; a shingle's fingerprint mixes those of
its words in order.  Two different words share a fingerprint with probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK = 1 << 20  # bytes fingerprinted at once; bounds memory at about 40 bytes per input byte

_BASE = 0x5851F42D4C957F2D
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = _VALUES.copy()
_LOWERED[65:91] = _VALUES[97:123]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK + 2), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= CHUNK + 2:
            _powers[name] = table
    return table


def _fingerprints(data: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and start of every word of ``data``, which begins and ends with a space."""
    raw = np.frombuffer(data, np.uint8)
    space = _SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    sums = (_LOWERED if lower else _VALUES)[raw]
    sums *= _power_table("up", _BASE, len(raw))[: len(raw)]
    np.cumsum(sums, out=sums)
    inverse = _power_table("down", pow(_BASE, -1, 2**64), len(raw))
    return mix((sums[end - 1] - sums[start - 1]) * inverse[start]), start


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` cut between words into pieces of about ``CHUNK`` bytes."""
    at = 0
    while len(data) - at > CHUNK:
        cut = at + CHUNK
        while cut < len(data) and not _SPACE[data[cut]]:
            cut += 1
        yield data[at:cut]
        at = cut
    yield data[at:]


def word_prints(texts: Sequence[str | None], lower: bool = False) -> list[np.ndarray]:
    """For every text the fingerprints of its words in order; none for a null or blank text.

    ``lower`` folds the letters A-Z first.
    """
    found: list[np.ndarray] = [np.empty(0, np.uint64)] * len(texts)
    group: list[tuple[int, bytes]] = []

    def flush() -> None:
        if not group:
            return
        sizes = np.array([len(data) + 1 for _, data in group])
        prints, start = _fingerprints(b" " + b" ".join(data for _, data in group) + b" ", lower)
        bounds = np.searchsorted(start, np.concatenate([[0], np.cumsum(sizes)]) + 1)
        for (k, _), a, b in zip(group, bounds[:-1], bounds[1:], strict=True):
            found[k] = prints[a:b] if not len(found[k]) else np.concatenate([found[k], prints[a:b]])
        group.clear()

    held = 0
    for k, text in enumerate(texts):
        for data in _pieces(text.encode()) if text else ():
            if held + len(data) > CHUNK:
                flush()
                held = 0
            group.append((k, data))
            held += len(data)
    flush()
    return found


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` words in order; of the whole text if it has fewer."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    out = words[:count].copy()
    for k in range(1, size):
        out *= _STEP
        out += words[k : k + count]
    return mix(out + np.uint64(size))


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The distinct shingle fingerprints of a text, ascending."""
    found = np.sort(windows(words, size))
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
