"""A cuckoo filter over numbered cells, as a numpy array.

A cell is a 32-bit number: the low 16 bits are the mark that is stored, the high
16 bits are the smaller of the two buckets in which it may lie. ``cell_of`` gives
the cell of a hash as a Spark expression, so tables can be joined on cells too.
Each cell is held at most once and can be taken out again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SLOTS = 4
COMFORTABLE = BUCKETS * SLOTS * 3 // 4   # cells that find a place quickly
_STEP = 0x5BD1                            # odd, so marks lead to different second buckets
_KICKS = 50


def cell_of(key: Column | str) -> Column:
    """The cell of a 64-bit hash, as a bigint."""
    key = F.col(key) if isinstance(key, str) else key
    mark = F.greatest(key.bitwiseAND(0xFFFF), F.lit(1))
    one = F.shiftrightunsigned(key, 16).bitwiseAND(0xFFFF)
    two = one.bitwiseXOR((mark * _STEP).bitwiseAND(0xFFFF))
    return F.least(one, two) * 65536 + mark


def _places(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The mark and both buckets of every cell."""
    mark, one = cells & 0xFFFF, cells >> 16
    return mark.astype(np.uint16), one, one ^ (mark * _STEP & 0xFFFF)


def empty() -> np.ndarray:
    return np.zeros((BUCKETS, SLOTS), dtype=np.uint16)


def contains(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
    mark, one, two = _places(cells)
    return (table[one] == mark[:, None]).any(axis=1) | (table[two] == mark[:, None]).any(axis=1)


def _fill(table: np.ndarray, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Puts marks into free slots of their buckets; True for those that found one."""
    order = np.argsort(bucket, kind="stable")
    at = bucket[order]
    start = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    rank = np.arange(len(at)) - np.repeat(start, np.diff([*start, len(at)]))
    free = table[at] == 0
    fits = rank < free.sum(axis=1)
    slot = (free.cumsum(axis=1) > rank[:, None]).argmax(axis=1)
    table[at[fits], slot[fits]] = mark[order][fits]
    placed = np.empty(len(bucket), dtype=bool)
    placed[order] = fits
    return placed


def insert(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Adds distinct cells that are not in the table yet; returns the table, wider if it had to grow.

    A mark goes to its first bucket, else to its second, else it takes the slot
    of another mark, which moves on to its own other bucket.
    """
    mark, bucket, _ = _places(cells)
    for kick in range(_KICKS):
        left = ~_fill(table, bucket, mark)
        mark, bucket = mark[left], bucket[left]
        if not len(mark):
            return table
        if not kick:
            bucket = bucket ^ (mark.astype(np.int64) * _STEP & 0xFFFF)
        else:
            # One newcomer per full bucket throws out an older mark.
            _, first = np.unique(bucket, return_index=True)
            full = first[(table[bucket[first]] != 0).all(axis=1)]
            slot = (mark[full].astype(np.int64) + kick) % table.shape[1]
            old = table[bucket[full], slot].copy()
            table[bucket[full], slot] = mark[full]
            mark[full] = old
            bucket[full] ^= old.astype(np.int64) * _STEP & 0xFFFF
    while len(mark):
        table = np.pad(table, ((0, 0), (0, SLOTS)))
        left = ~_fill(table, bucket, mark)
        mark, bucket = mark[left], bucket[left]
    return table


def remove(table: np.ndarray, cells: np.ndarray) -> None:
    """Takes out distinct cells; those that are not there change nothing."""
    mark, one, two = _places(cells)
    at = np.where((table[one] == mark[:, None]).any(axis=1), one, two)
    held = table[at] == mark[:, None]
    found = held.any(axis=1)
    table[at[found], held[found].argmax(axis=1)] = 0
