"""Packs tokenized documents into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest document that
still fits; then its shortest document is taken out again if two documents
that are not yet packed fill the gap it leaves more tightly.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from tokenizers import Tokenizer
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelwright.llm.batches import slices

CAPACITY = 2048
END_OF_DOCUMENT = 0
PIECES_AT_ONCE = 400_000
# How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def encoder(path: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary of a byte-level BPE ``tokenizer.json`` file.

    Such files write bytes as characters: printable ones as themselves, the
    others as the characters from code point 256 on, in order. The file's added
    tokens are the encoder's special ones.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): rank
             for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every piece of every document.

    A document is the ids of its whole text and an end mark. Only one longer
    than ``capacity`` is cut: all its pieces but the first are full. NULL and
    empty texts are one end mark; repeated rows are cut each for itself. An added
    token of the vocabulary, such as ``<|endoftext|>``, is one id where a text has it.
    ``tokenizer`` is the path of the vocabulary file on the machines that run
    the tasks, by default ``byte_bpe_50k.json`` in their ``TOKENIZER_DIR``.
    """
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        def encode(text: str) -> list[int]:
            try:
                return encoder(path).encode(text, allowed_special="all")
            except ValueError:
                # It gives up on runs of about a million blanks; this one is slower but does not.
                return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids

        for frame in slices(frames):
            out = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.array(encode(text or "") + [END_OF_DOCUMENT], dtype="<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    out.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end = end, end + capacity
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInPandas(rows, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"))


def best_two_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in the bin for each length (from 1 to ``capacity``).

    The stock of unpacked lengths is a bit set, so the longest length that
    fits a gap, and whether two lengths add up to one, are single operations.
    """
    order = np.argsort(lengths, kind="stable")
    edges = np.searchsorted(lengths[order], np.arange(capacity + 2))
    left, first = np.diff(edges).tolist(), edges.tolist()
    stock = sum(1 << n for n in range(1, capacity + 1) if left[n])
    mirror = sum(1 << (capacity - n) for n in range(1, capacity + 1) if left[n])
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)

    def change(n: int, by: int) -> None:
        nonlocal stock, mirror
        had, left[n] = left[n], left[n] + by
        if not had or not left[n]:
            stock ^= 1 << n
            mirror ^= 1 << (capacity - n)

    number = 0
    while stock:
        held, gap = [], capacity
        while fits := stock & ((1 << gap + 1) - 1):
            n = fits.bit_length() - 1
            change(n, -1)
            held.append(n)
            gap -= n
        if gap and stock:
            shortest = held[-1]
            for both in range(gap + shortest, shortest, -1):
                pairs = stock & (mirror >> (capacity - both))
                if both % 2 == 0 and pairs >> (both // 2) & 1 and left[both // 2] < 2:
                    pairs ^= 1 << (both // 2)
                if pairs:
                    n = pairs.bit_length() - 1
                    change(n, -1)
                    change(both - n, -1)
                    change(shortest, 1)
                    held[-1:] = [n, both - n]
                    break
        at = 0
        for n in held:
            # Documents of one length are interchangeable: take the last unplaced.
            i = order[first[n]]
            first[n] += 1
            bins[i], offsets[i] = number, at
            at += n
        number += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` up to ``capacity``.

    Pieces are spread evenly over the tasks by a hash of the whole row, and
    each task packs its own, at most 400,000 at a time, so a sequence never
    spans tasks. Sequence numbers are unique but not consecutive. Columns
    already called ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        following = TaskContext.get().partitionId() << 40
        held: list[pd.DataFrame] = []

        def packed() -> pd.DataFrame:
            nonlocal following, held
            block, held = pd.concat(held, ignore_index=True), []
            bins, offsets = best_two_fit(block["length"].to_numpy(dtype=np.int64), capacity)
            block["sequence_id"], block["offset"] = bins + following, offsets
            following += int(bins.max()) + 1
            return block

        for frame in frames:
            if len(frame):
                held.append(frame)
            if sum(map(len, held)) >= PIECES_AT_ONCE:
                yield packed()
        if held:
            yield packed()

    spread = pieces.repartition(F.xxhash64(*pieces.columns))
    return spread.sortWithinPartitions(*pieces.columns).mapInPandas(rows, schema)
