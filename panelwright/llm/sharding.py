"""Shards of near-equal size, cut from key ranges found by sampling.

Records are ordered by a key, so that equal keys lie side by side, and the
order is cut into shards of equal bytes. The order is never sorted as a whole:
splitters drawn from a sample in proportion to size divide it into ranges, a
range that is still too full (one key may hold a third of all records) is
divided again by a hash of the record, and exact totals per range tell every
range where in the global order it begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.session import materialize

RECORDS_PER_RANGE = 1_000_000
RANGES_PER_SHARD = 8
DRAWS_PER_RANGE = 32


def _uniform(*columns: Column | str) -> Column:
    """A number in (0, 1) that depends only on the columns."""
    return (F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def splitters_up_to(splitters: list[int], key: Column) -> Column:
    """How many of the ascending splitters are not above the key, by halving steps."""
    if not splitters:
        return F.lit(0)
    table = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<bigint>")
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda low, step: F.when(F.get(table, low + step - 1) <= key, low + step).otherwise(low))


def assign_shards(records: DataFrame, key: str, size: str, n_shards: int) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (the place in it, gapless from 0).

    ``key`` and ``size`` name bigint columns; sizes are positive. Shards
    follow the order of the keys and differ in total size by little more than
    one record. Equal keys stay together unless they hold more than a shard.
    Repeated rows each get a slot of their own, NULL keys come first, columns
    already called ``shard`` or ``slot`` are replaced, and an empty table
    gives an empty table.
    """
    columns = [c for c in records.columns if c not in ("shard", "slot")]
    row = F.struct(*columns)
    rows = materialize(records.select(
        row.alias("row"), F.coalesce(F.col(key), F.lit(-(1 << 63))).alias("key"),
        F.col(size).alias("size"), F.xxhash64(*columns).alias("tie")))
    total = rows.agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).first()
    if not total["n"]:
        return records.select(*columns, F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))

    n_ranges = max(n_shards * RANGES_PER_SHARD, total["n"] // RECORDS_PER_RANGE)
    # The smallest of -ln(u) / size over all records are a draw in which the
    # chance of a record is proportional to its size.
    drawn = sorted(r["key"] for r in rows.select("key", (-F.log(_uniform("tie")) / F.col("size")).alias("at"))
                   .orderBy("at").limit(n_ranges * DRAWS_PER_RANGE).select("key").collect())
    splitters = sorted({drawn[i * len(drawn) // n_ranges] for i in range(1, n_ranges)})

    placed = rows.withColumn("range", splitters_up_to(splitters, F.col("key")))
    fill = total["bytes"] / n_ranges
    parts = F.ceil(F.sum("size") / F.lit(2 * fill)).alias("parts")
    # One row per range, and there are n_ranges at most.
    placed = placed.join(F.broadcast(placed.groupBy("range").agg(parts)), "range")
    placed = placed.withColumn("part", F.floor(_uniform("tie") * F.col("parts")))
    cells = placed.groupBy("range", "part").agg(F.sum("size").alias("cell_bytes"), F.count("*").alias("cell_rows"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("range", "part",
                         F.coalesce(F.sum("cell_bytes").over(before), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("cell_rows").over(before), F.lit(0)).alias("rows_before"))
    order = Window.partitionBy("range", "part").orderBy("key", "tie")
    through = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("bytes_before") + F.col("through") - F.col("size") / 2
    ranked = materialize(
        placed.join(F.broadcast(cells), ["range", "part"])
        .select("row", "size", "bytes_before", through.alias("through"),
                (F.col("rows_before") + F.row_number().over(order)).alias("rank"))
        .select("row", "rank", F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / total["bytes"]))
                .cast("int").alias("shard")))
    first = ranked.groupBy("shard").agg(F.min("rank").alias("first"))
    return (ranked.join(F.broadcast(first), "shard")
            .select("row.*", "shard", (F.col("rank") - F.col("first")).alias("slot")))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Writes each shard to its own folder ``shard=N`` below a new folder."""
    (assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))


def document_shards(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Shards of documents in which equal texts lie together.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: the
    size is the text's UTF-8 bytes plus one, ``law`` says that shards are equal
    in bytes, and ``grown_shard`` is NULL because adding a shard moves every
    boundary. A NULL text counts as an empty one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                          F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    return assign_shards(records, "text_key", "size", n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
