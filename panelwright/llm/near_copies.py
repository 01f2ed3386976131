"""Documents whose word shingles overlap, found through parity sketches.

Every shingle flips one bit of a document's sketch, so bits that both of two
documents set cancel out and the number of bits in which their sketches differ
(the Hamming distance) is never more than the number of shingles that only one
of them has. Two documents can therefore be told apart from their sketches
alone, and only the pairs that survive are compared shingle by shingle.

Which sketches to compare follows from the pigeonhole principle: linked
documents lack at most a quarter of each other's shingles, so among any
quarter plus one of a document's set bits, taken in an order that is the same
for all documents, at least one is shared. Those bits, within bands of similar
size, are the join keys. Bits set by very many documents come last in the
order, so a passage that half the corpus quotes does not bring its quoters
together unless it makes up most of their text. In all other documents the
first 48 of these bits are enough: at least every second of them is shared, so
the chance that two linked documents have none in common is below 10**-14,
about that of a clash between hashes.

A document with thousands of near copies is not compared with every one of
them: each group under a key is first linked through a few of its members, and
only the others that are still in different components are compared in pairs.
Under the smallest key that two documents share, none of the keys before it is
shared; pairs are left out under keys where one of the last few before it is.

The sketch of a long document covers a part of its shingles, the same part for
all documents of its size band, or else half of its bits would be set by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.batches import slices
from panelwright.llm.components import components
from panelwright.llm.shingles import mix, shingle_sets
from panelwright.session import materialize

WIDTH = 5
SIMILARITY = 75          # percent of the union that linked documents share
SKETCH_WORDS = 16        # 64-bit words of the sketch that is compared bit by bit
COMMON_SHARE = 1_000     # a shingle in more than one of so many documents comes last
ENOUGH_KEYS = 48
KEYS_BEFORE = 3          # how many keys before a shared one are looked at
LEADERS = 2              # members of a group that all others are compared with
LEADER_SETS = (1, 8)     # how many different choices of them there are, per round
FULL_SKETCH_BANDS = 4    # below 4 ** 5 shingles the sketch covers all of them
CHARS_AT_ONCE = 1 << 18
_BITS = SKETCH_WORDS * 64
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]


def _node(shingles: np.ndarray) -> int:
    """One signed number for a set of shingles; equal sets are one node."""
    with np.errstate(over="ignore"):
        total = np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))
    return int(mix(np.array([total + np.uint64(len(shingles))])).view(np.int64)[0])


def _sets(frame: pd.DataFrame, seen: set[int]) -> list[tuple[int, np.ndarray]]:
    """The shingle sets of a slice that this task has not seen before."""
    out = []
    for shingles in shingle_sets(frame["text"].tolist(), WIDTH):
        if len(shingles) and (node := _node(shingles)) not in seen:
            seen.add(node)
            out.append((node, shingles))
    return out


def _bands(n: int) -> range:
    """The size bands in which a set of ``n`` shingles can have a partner at least as large.

    A partner has at most n / 0.75 shingles; when that reaches the next band,
    the document is a candidate there too.
    """
    return range((n.bit_length() - 1) // 2, ((100 * n // SIMILARITY).bit_length() - 1) // 2 + 1)


def _halvings(band):
    """How often the shingles that a band's sketches cover are halved (number or column)."""
    return (band > FULL_SKETCH_BANDS) * (2 * (band - FULL_SKETCH_BANDS) + 1)


def _sketch(shingles: np.ndarray, band: int) -> np.ndarray:
    """The parity of the number of covered shingles on each of the sketch's bits."""
    if halvings := _halvings(band):
        shingles = shingles[shingles < np.uint64(1 << 64 - halvings)]
    flips = np.bincount((shingles % np.uint64(_BITS)).astype(np.int64), minlength=_BITS)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.int64)


def _survey(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per document (``kind`` 0) and one per shingle frequent in a slice (1)."""
    for frame in slices(frames, chars=16 * CHARS_AT_ONCE):
        sets = [s for part in slices([frame], chars=CHARS_AT_ONCE) for s in shingle_sets(part["text"].tolist(), WIDTH)]
        nodes = [_node(s) if len(s) else None for s in sets]
        yield pd.DataFrame({"kind": 0, "doc_id": frame["doc_id"].astype("Int64").to_numpy(),
                            "node": pd.array(nodes, dtype="Int64"), "n": [len(s) for s in sets]})
        once = [s for s in dict(zip(nodes, sets)).values() if len(s)]
        if once:
            shingle, count = np.unique(np.concatenate(once), return_counts=True)
            often = count >= max(8, len(once) // 256)
            yield pd.DataFrame({"kind": 1, "doc_id": pd.array([None] * often.sum(), dtype="Int64"),
                                "node": shingle[often].view(np.int64), "n": count[often]})


def _key_rows(common: np.ndarray, enough: int | None):
    """Keys and sketches of every document that this task has not seen before.

    One row per size band with ``keys``, the bits of which a linked document
    must share one.
    """
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for frame in slices(frames, chars=CHARS_AT_ONCE):
            out = []
            for node, s in _sets(frame, seen):
                n = len(s)
                rank = mix(s) >> np.uint64(1)
                take = n - -(-SIMILARITY * n // 100) + 1
                known = np.zeros(n, dtype=bool)
                if len(common):
                    known = common[np.minimum(np.searchsorted(common, s), len(common) - 1)] == s
                    rank |= known.astype(np.uint64) << np.uint64(63)
                if enough and 2 * known.sum() <= n:
                    take = min(take, enough)
                picked = s[np.argpartition(rank, take - 1)[:take]] if take < n else s
                out += [(node, band, n, mix(picked + np.uint64(band)).view(np.int64), *_sketch(s, band))
                        for band in _bands(n)]
            yield pd.DataFrame(out, columns=["node", "band", "n", "keys", *SKETCH])
    return rows


def _full_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: set[int] = set()
    for frame in slices(frames, chars=CHARS_AT_ONCE):
        if sets := _sets(frame, seen):
            yield pd.DataFrame({"node": [node for node, _ in sets],
                                "shingles": [s.view(np.int64) for _, s in sets]})


def _verified(pairs: DataFrame, docs: DataFrame, named: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose whole shingle sets overlap enough."""
    pairs = materialize(pairs)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = materialize(named.join(ends, "node").select("doc_id"))
    sets = docs.join(wanted, "doc_id").mapInPandas(_full_sets, "node bigint, shingles array<bigint>")
    x, y = sets.alias("x"), sets.alias("y")
    shared, both = F.size(F.array_intersect("x.shingles", "y.shingles")), F.size("x.shingles") + F.size("y.shingles")
    return materialize(pairs.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node"))
                       .where(100 * shared >= SIMILARITY * (both - shared)).select("a", "b"))


def _close(a: str, b: str) -> Column:
    """True unless sizes or sketches show that two sets differ by too much.

    The distance of full sketches is a strict lower bound. Where they cover a
    part, the part's share of the difference may be exceeded by eight standard
    deviations, which happens less than once in 10**13 pairs.
    """
    size = lambda side: F.col(f"{side}.n")
    distance = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH), F.lit(0))
    most = (100 - SIMILARITY) * (size(a) + size(b)) / (100 + SIMILARITY)
    band = F.col(f"{a}.band")
    part = most / F.pow(F.lit(2), 2 * (band - FULL_SKETCH_BANDS) + 1)
    return ((100 * size(a) >= SIMILARITY * size(b)) & (100 * size(b) >= SIMILARITY * size(a))
            & (distance <= F.when(band <= FULL_SKETCH_BANDS, most + 1e-6).otherwise(part + 8 * F.sqrt(part) + 8)))


def near_copies(docs: DataFrame, enough_keys: int | None = ENOUGH_KEYS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    ``component_id`` is the smallest ``doc_id`` reachable through links, where
    two documents are linked when the five-word shingles they share are at
    least 75 % of all that either has. Rows with equal shingles are always
    linked. A text that is NULL or has no words has no shingles and is alone.
    A repeated ``doc_id`` keeps all its rows. A NULL ``doc_id`` is never a
    component's name; a row that can reach no other name gets NULL. Other
    columns are ignored; an empty table gives an empty table. ``enough_keys=None``
    compares documents under as many keys as make a miss impossible, at a cost
    that grows with their length.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    survey = materialize(docs.mapInPandas(_survey, "kind int, doc_id bigint, node bigint, n bigint"))
    listed = survey.where("kind = 0").select("doc_id", "node", "n")
    total = listed.count()
    # At most (mean set size) * COMMON_SHARE shingles can be this frequent.
    common = (survey.where("kind = 1").groupBy("node").agg(F.sum("n").alias("n"))
              .where(F.col("n") > total / COMMON_SHARE).toPandas()["node"].to_numpy(dtype=np.int64))
    words = ", ".join(f"{s} bigint" for s in SKETCH)
    found = materialize(docs.mapInPandas(_key_rows(np.sort(common.view(np.uint64)), enough_keys),
                                         f"node bigint, band int, n bigint, keys array<bigint>, {words}"))
    named = materialize(listed.where("node is not null and doc_id is not null")
                        .groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    sketches = materialize(found.drop("keys").dropDuplicates(["node", "band"]))
    keys = found.select(F.explode("keys").alias("key"), "node")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    rows = materialize(found.select(F.explode("keys").alias("key"), "node", "band").join(shared, "key").distinct()
                       .withColumn("component", F.col("node")))

    def similar(pairs: DataFrame) -> DataFrame:
        x, y = sketches.alias("x"), sketches.alias("y")
        at = lambda side, node: (F.col(node) == F.col(f"{side}.node")) & (F.col("p.band") == F.col(f"{side}.band"))
        return (pairs.alias("p").join(x, at("x", "a")).join(y, at("y", "b"))
                .where(_close("x", "y")).select("a", "b").distinct())

    links = None
    for choices in LEADER_SETS:
        order = [F.xxhash64("node", F.pmod("key", F.lit(choices)), F.lit(i)) for i in range(LEADERS)]
        leaders = rows.groupBy("key").agg(
            F.array_distinct(F.array(*[F.min_by(F.struct("node", "component"), o) for o in order])).alias("leaders"))
        rows = materialize(rows.join(leaders, "key"))
        pairs = (rows.select("node", "band", "component", F.explode("leaders").alias("leader"))
                 .where("component <> leader.component")
                 .select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"), "band")
                 .distinct())
        linked = _verified(similar(pairs), docs, named)
        links = linked if links is None else links.union(linked)
        # Leaders have now been compared with their whole group. The others
        # need to be, with each other, where they are not linked by now.
        others = materialize(
            rows.where("not array_contains(leaders.node, node)").select("key", "node", "band")
            .join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node")))
        apart = (others.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
                 .where("lo < hi").select("key"))
        rows = materialize(others.join(apart, "key"))

    # A document's own number stands in for keys before its first.
    own, before = Window.partitionBy("node", "band").orderBy("key"), range(1, KEYS_BEFORE + 1)
    rest = materialize(rows.join(sketches, ["node", "band"]).select(
        "*", *[F.coalesce(F.lag("key", i).over(own), "node").alias(f"before{i}") for i in before]))
    x, y = rest.alias("x"), rest.alias("y")
    same = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
    for i, j in product(before, before):
        same &= F.col(f"x.before{i}") != F.col(f"y.before{j}")
    pairs = x.join(y, same & _close("x", "y")).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    label = components(links.union(_verified(pairs, docs, named)))

    placed = materialize(named.join(label, "node", "left").withColumn(
        "component", F.coalesce("component", "node")))
    names = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = placed.join(names, "component").select("node", "component_id")
    return (listed.join(found, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id")))
