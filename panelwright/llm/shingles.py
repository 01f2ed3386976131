"""Word and shingle hashes of whole texts, computed on UTF-8 bytes with numpy.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return); A-Z count as a-z. A shingle
is ``width`` words in a row; a text with fewer words is one shingle, and a
text without words has none. Hashes have 64 bits and depend only on the text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_U = np.uint64
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

# One random number per byte value, equal for a letter's two cases.
_BYTE = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < size, kept and doubled as texts get longer."""
    table = _powers[name]
    while len(table) < size:
        step = _U(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    _powers[name] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts, in order, and where each text's words begin."""
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), dtype=np.uint8)
    text_start = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    edge = np.diff(WHITE[data].view(np.int8), prepend=1)
    start, end = np.flatnonzero(edge < 0), np.flatnonzero(edge > 0)
    # A word's hash is the sum of its bytes' numbers times powers of the base;
    # differences of running sums give it for all words at once.
    running = np.empty(len(data) + 1, dtype=np.uint64)
    running[0] = 0
    np.cumsum(_BYTE[data] * _power_table("up", _BASE, len(data))[:len(data)], out=running[1:])
    inverse = _power_table("down", pow(_BASE, -1, 1 << 64), len(data))
    return mix((running[end] - running[start]) * inverse[start]), np.searchsorted(start, text_start)


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> list[np.ndarray]:
    """The distinct shingles of every text as ascending 64-bit hashes."""
    words, first = word_hashes(texts)
    total = np.full(max(0, len(words) - width + 1), width, dtype=np.uint64)
    for k in range(width):
        total = total * _U(_BASE) + words[k:k + len(total)]
    total = mix(total)
    out = []
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= width:
            found = np.sort(total[start:end - width + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif end > start:
            whole = words[start:end] * _power_table("up", _BASE, width)[:end - start]
            out.append(mix(whole.sum(keepdims=True) + _U(end - start)))
        else:
            out.append(words[:0])
    return out
