"""File sources and the stage sink.

Stages persist to Parquet, the one sink: a written stage is the lineage cut
for everything downstream and the hand-off point between jobs. Readers take
an explicit schema where the file format has none of its own, so types do not
depend on sampling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_stage(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Writes one stage's table as Parquet.

    ``partition_by`` lays the table out by a low-cardinality column (such as
    the year) so later readers prune whole folders. The default refuses to
    write over an existing folder; pass ``mode="overwrite"`` to replace one
    deliberately.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def land_stream(spark: SparkSession, schema: str, input_path: str, prepare: Callable[[DataFrame], DataFrame],
                landed_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Appends the rows of arriving Parquet files, prepared row by row, to the Parquet files in ``landed_path``.

    Spark's file sink lists what each finished micro-batch wrote, so a batch that
    is repeated after a failure is read once. ``available_now`` stops the stream
    when everything that is there has been read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (prepare(reader.parquet(input_path)).writeStream.format("parquet").outputMode("append")
              .option("path", landed_path).option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def scan_csv(spark: SparkSession, paths: str | Sequence[str], schema: str | None = None,
             infer: bool = False) -> DataFrame:
    """Headered CSV in which an empty field or ``NA`` is missing.

    Give ``schema`` for production reads; ``infer`` samples the files instead
    and costs an extra pass.
    """
    reader = (spark.read.option("header", True).option("nullValue", "NA")
              .option("emptyValue", None).option("escape", '"').option("mode", "PERMISSIVE"))
    if schema:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def scan_codelists(spark: SparkSession, paths: Sequence[str],
                   infer: bool = True) -> dict[str, DataFrame]:
    """Each code list file as a table named after its file stem.

    Code lists come with different columns, so each file is its own read; the
    files themselves are small dimension tables.
    """
    out = {}
    for p in paths:
        stem = p.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[0]
        out[stem] = scan_csv(spark, p, infer=infer)
    return out


def stack_codelists(tables: dict[str, DataFrame], code_col: str = "code",
                    name_col: str = "name") -> DataFrame:
    """All code lists in one long table ``(codelist, code, name)``.

    Each list contributes its first column as the code and its second as the
    label, cast to text, so lists with different schemas can be queried
    together.
    """
    parts = []
    for stem, df in tables.items():
        cols = df.columns
        label = F.col(f"`{cols[1]}`").cast("string") if len(cols) > 1 else F.lit(None).cast("string")
        parts.append(df.select(F.lit(stem).alias("codelist"),
                               F.col(f"`{cols[0]}`").cast("string").alias(code_col),
                               label.alias(name_col)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_sheet_export(spark: SparkSession, path: str, headers: dict[str, str],
                      beginnings: dict[str, str] | None = None, first_header: str = "Index") -> DataFrame:
    """The data records of a spreadsheet exported to CSV, as text columns.

    The header is the record whose first cell is ``first_header``; it may stand
    anywhere below a preamble, and the columns in any order. Data records are
    those whose first cell is an integer. ``headers`` gives for every output
    column the header of the column it is read from; ``beginnings`` does so for
    columns whose header goes on after the words given. Cells keep line breaks, quotes and outer spaces; an empty cell is NULL. Fails
    when the header or one of its columns is missing.
    """
    reader = spark.read.option("multiLine", True).option("escape", '"').option("header", False)
    # The widest record sets the number of columns, not the first one, which
    # may be a title.
    width = spark.read.text(path).select(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    cells = [f"c{i}" for i in range(width)]
    rows = reader.schema(", ".join(f"{c} STRING" for c in cells)).csv(path)
    header = rows.where(F.col("c0") == first_header).first()
    if header is None:
        raise ValueError(f"no record begins with {first_header!r}")
    place = {name: next((c for c in cells if header[c] == wanted), None) for name, wanted in headers.items()}
    for name, wanted in (beginnings or {}).items():
        place[name] = next((c for c in cells if (header[c] or "").startswith(wanted)), None)
    for name, cell in place.items():
        if cell is None:
            raise ValueError(f"no column for {name!r}")
    return (rows.where(F.col("c0").rlike(r"^\s*[0-9]+\s*\z"))
            .select(*[F.nullif(F.col(c), F.lit("")).alias(name) for name, c in place.items()]))
