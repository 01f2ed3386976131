"""Removes lines that an earlier document already has, and can take documents back.

A line's key is its text without white space at either end and with A-Z in
lower case. Keys of at least ten characters that several documents hold lose
their lines in all of them but the one with the smallest ``doc_id``.

The index has three tables. ``references`` says exactly which document holds
which key. ``filters`` has one cuckoo filter per shard of the keys; a key whose
cell is taken when it arrives may be held already, and only such keys are
counted. ``counts`` has the exact number of references and the first document of
every key that several documents hold. Most lines of a corpus are unique, so
most never get past the filter. Adding documents or removing them leaves the same
counts as if the remaining documents had been indexed at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm import cuckoo
from panelwright.llm.batches import slices
from panelwright.session import materialize

LEAST_CHARS = 10
WHITE = b" \t\n\x0b\x0c\r"
CELL = ["shard", "cell"]


class LineIndex(NamedTuple):
    references: DataFrame    # doc_id, key, check: the two halves of a 128-bit hash
    filters: DataFrame       # shard, slots, filter
    counts: DataFrame        # key, check, n_references, first_doc
    shards: int


def _line_keys(text: str) -> list[bytes | None]:
    """For every line the hash of its key, None for keys that are too short."""
    out = []
    for line in text.encode("utf-8", "replace").lower().split(b"\n"):
        line = line.strip(WHITE)
        long = len(line) >= LEAST_CHARS and (len(line) >= 4 * LEAST_CHARS or len(line.decode()) >= LEAST_CHARS)
        out.append(xxhash.xxh3_128_digest(line) if long else None)
    return out


def _references(docs: DataFrame) -> DataFrame:
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            held = [dict.fromkeys(_line_keys(text)) if text else {} for text in frame["text"]]
            for keys in held:
                keys.pop(None, None)
            hashes = np.frombuffer(b"".join(k for keys in held for k in keys), dtype=np.int64).reshape(-1, 2)
            yield pd.DataFrame({"doc_id": np.repeat(frame["doc_id"].to_numpy(dtype=np.int64), [len(k) for k in held]),
                                "key": hashes[:, 0], "check": hashes[:, 1]})

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .where("doc_id is not null").mapInPandas(rows, "doc_id bigint, key bigint, check bigint"))


def _in_cells(keyed: DataFrame, shards: int) -> DataFrame:
    return keyed.withColumns({"shard": (F.shiftrightunsigned("key", 32) % shards).cast("int"),
                              "cell": cuckoo.cell_of("key")})


def _combined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each cell of a batch once, so that a line found everywhere is not sent everywhere."""
    for frame in frames:
        both, count = np.unique(frame["shard"].to_numpy() << np.int64(32) | frame["cell"].to_numpy(), return_counts=True)
        yield pd.DataFrame({"shard": both >> 32, "slots": 0, "filter": None, "cell": both & 0xFFFFFFFF,
                            "again": count > 1})


def _refilter(leave: bool):
    """Passes the cells of each shard through its filter.

    The filter comes before the cells. With ``leave`` the cells are taken out;
    else they are put in, and those that were taken already are returned too.
    """
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, table = None, cuckoo.empty()

        def finished() -> pd.DataFrame:
            return pd.DataFrame({"shard": [shard], "slots": [table.shape[1]], "filter": [table.tobytes()], "cell": [None]})

        for frame in frames:
            for number, part in frame.groupby("shard", sort=True):
                if number != shard:
                    if shard is not None:
                        yield finished()
                    shard, table = number, cuckoo.empty()
                stored = part["filter"].notna()
                for slots, filled in zip(part["slots"][stored], part["filter"][stored]):
                    table = np.frombuffer(filled, dtype=np.uint16).reshape(-1, slots).copy()
                part = part[~stored]
                cells, first, count = np.unique(part["cell"].to_numpy(dtype=np.int64), return_index=True, return_counts=True)
                if leave:
                    cuckoo.remove(table, cells)
                    continue
                taken = cuckoo.contains(table, cells)
                table = cuckoo.insert(table, cells[~taken])
                twice = cells[taken | (count > 1) | part["again"].to_numpy(dtype=bool)[first]]
                yield pd.DataFrame({"shard": number, "slots": 0, "filter": None, "cell": twice})
        if shard is not None:
            yield finished()
    return rows


def _filtered(filters: DataFrame | None, cells: DataFrame, leave: bool) -> DataFrame:
    rows = cells.select(*CELL).mapInPandas(_combined, "shard int, slots int, filter binary, cell bigint, again boolean")
    if filters is not None:
        rows = rows.unionByName(filters.select("shard", "slots", "filter", F.lit(None).cast("bigint").alias("cell"),
                                               F.lit(False).alias("again")))
    return materialize(rows.repartition("shard").sortWithinPartitions("shard", F.col("cell").asc_nulls_first())
                       .mapInPandas(_refilter(leave), "shard int, slots int, filter binary, cell bigint"))


def _recounted(references: DataFrame, cells: DataFrame, shards: int, before: DataFrame | None) -> DataFrame:
    """The exact counts, computed anew for the keys in the given cells."""
    now = (_in_cells(references, shards).join(cells, CELL, "left_semi").groupBy("key", "check")
           .agg(F.count("*").alias("n_references"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last"))
           .where("first_doc < last").drop("last"))
    if before is not None:
        now = now.union(_in_cells(before, shards).join(cells, CELL, "left_anti").drop(*CELL))
    return materialize(now)


def add_documents(docs: DataFrame, index: LineIndex | None = None) -> LineIndex:
    """The index with the lines of ``doc_id, text`` added; a new one if none is given.

    Rows that share an id count as one document. Rows without an id are not
    indexed: they neither cost other documents a line nor lose one. A NULL text
    has no line worth a key. Other columns are ignored, and an empty table adds
    nothing. Documents that the index already has must be removed first.
    """
    new = materialize(_references(docs))
    shards = index.shards if index else new.count() // cuckoo.COMFORTABLE + 1
    passed = _filtered(index and index.filters, _in_cells(new, shards), leave=False)
    taken = materialize(passed.where("filter is null").select(*CELL).distinct())
    references = index.references.union(new) if index else new
    return LineIndex(references, passed.where("filter is not null").drop("cell"),
                     _recounted(references, taken, shards, index and index.counts), shards)


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents of the column ``doc_id``; unknown ids change nothing.

    Lines that only these documents kept come back in the next one that has them.
    """
    ids = materialize(ids.select("doc_id").distinct())
    cells = _in_cells(index.references.join(ids, "doc_id", "left_semi"), index.shards).select(*CELL)
    cells = materialize(cells.distinct())
    references = materialize(index.references.join(ids, "doc_id", "left_anti"))
    held = _in_cells(references, index.shards).select(*CELL)
    filters = _filtered(index.filters, cells.join(held, CELL, "left_anti"), leave=True)
    return LineIndex(references, filters.drop("cell"), _recounted(references, cells, index.shards, index.counts),
                     index.shards)


def _kept(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in slices(frames):
        n_lines, n_dropped, texts = [], [], []
        for text, dropped in zip(frame["text"], frame["dropped"]):
            lines = (text or "").split("\n")
            n_lines.append(len(lines))
            if dropped is not None:
                gone = {hash.to_bytes(8, "little", signed=True) for hash in dropped.tolist()}
                lines = [line for line, key in zip(lines, _line_keys(text)) if key is None or key[:8] not in gone]
            n_dropped.append(n_lines[-1] - len(lines))
            texts.append("\n".join(lines))
        yield pd.DataFrame({"doc_id": frame["doc_id"], "n_lines": n_lines, "n_dropped": n_dropped,
                            "text": texts})


def without_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` for every row of ``doc_id, text``.

    ``text`` has lost the lines that an earlier document of the index holds;
    ``n_lines`` counts the lines before that. A NULL or empty text is one empty
    line. A document that the index does not know stays as it is.
    """
    repeated = (index.references.join(index.counts, ["key", "check"]).where("doc_id > first_doc")
                .groupBy("doc_id").agg(F.collect_set("key").alias("dropped")))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # As text, since pandas would round large ids beside a NULL.
    return (docs.join(repeated, "doc_id", "left").withColumn("doc_id", F.col("doc_id").cast("string"))
            .mapInPandas(_kept, "doc_id string, n_lines bigint, n_dropped bigint, text string")
            .withColumn("doc_id", F.col("doc_id").cast("bigint")))
