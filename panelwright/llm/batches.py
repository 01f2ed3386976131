"""Bounded slices of the pandas batches that Spark hands to Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def slices(frames: Iterable[pd.DataFrame], text: str = "text",
           chars: int = 4 << 20) -> Iterator[pd.DataFrame]:
    """Cuts batches into runs of rows of about ``chars`` characters of text.

    Work arrays that grow with the text then stay bounded however long the
    documents of a batch are. A single longer document is a slice of its own.
    """
    for frame in frames:
        size = frame[text].str.len().fillna(0).to_numpy(dtype=np.int64)
        part = np.cumsum(size) // chars
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(frame)]):
            if end > start:
                yield frame.iloc[start:end]
