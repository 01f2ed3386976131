"""Locality-sensitive digests: similar texts have similar fingerprints.

Every triplet of bytes a few places apart is hashed into one of 1,024 buckets.
The digest says in which quarter of the buckets, by count, each bucket is, and
how long the text is. Replacing half of a text leaves about half of the
buckets where they were; an unrelated text moves most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 1024
OFFSETS = (0, 5, 11)       # distant bytes say more about a text than about its language
OCTAVE = 8                 # length steps per doubling
LENGTH_WEIGHT = 0.02       # what a length step adds to the mean bucket difference
UNRELATED = 1.6            # mean difference from which texts count as unrelated
# A bucket that moved from the lowest to the highest quarter counts twice.
_MOVED = np.array([0, 1, 2, 6], dtype=np.float32)


def fingerprint(text: str | None) -> str:
    """Hex digits of the length step (one byte) and two bits per bucket."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    size = len(data)
    data = np.concatenate([data, np.zeros(OFFSETS[-1], dtype=np.uint8)]).astype(np.uint32)
    value = sum(data[at:at + size] << np.uint32(8 * i) for i, at in enumerate(OFFSETS)) * np.uint32(0x9E3779B1)
    value = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA77)
    count = np.bincount(value >> np.uint32(22), minlength=BUCKETS)
    quarter = np.searchsorted(np.quantile(count, [0.25, 0.5, 0.75]), count).astype(np.uint8).reshape(-1, 4)
    packed = (quarter << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return bytes([min(255, round(OCTAVE * np.log2(size + 1)))]).hex() + packed.tobytes().hex()


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, 0 for those of unrelated texts."""
    x, y = (np.frombuffer(bytes.fromhex(f), dtype=np.uint8) for f in (a, b))
    shifts = np.array([0, 2, 4, 6], dtype=np.uint8)
    quarters = [(side[1:, None] >> shifts & 3).astype(np.int8) for side in (x, y)]
    difference = _MOVED[np.abs(quarters[0] - quarters[1])].mean() + LENGTH_WEIGHT * abs(int(x[0]) - int(y[0]))
    return float(1 - min(difference, UNRELATED) / UNRELATED)


@F.pandas_udf(StringType())
def _fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([fingerprint(t) for t in texts], dtype=object)


@F.pandas_udf(DoubleType())
def _likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b)], dtype=float)


def fingerprint_of(text: Column | str) -> Column:
    """The fingerprint of a whole text; NULL counts as empty. Equal texts have equal ones."""
    return _fingerprints(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))


def likeness_of(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are, from 0 to 1; NULL if either is NULL."""
    return _likenesses(a, b)
