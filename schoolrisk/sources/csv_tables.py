"""CSV exports as the typed Parquet tables that all jobs read.

The exports are published as headed CSV files.  They are converted once:
columns bind by header name whatever their order, columns that a file lacks
are null, and later jobs get column pruning and pushed filters.

A quoted field may hold line breaks, yet large files are split over tasks:
files are read line by line, and a line starts a record when the number of
quotes before it in its file is even.  That is told by the lines with an odd
number of quotes: a sum over the blocks that Spark splits a file into, plus a
running sum within a block.  If no line
of a table has an odd number of quotes, every line is a record and no row moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolrisk.operators.joins import broadcast_if_small
from schoolrisk.schemas import RAW_TABLES
from schoolrisk.session import ensure_checkpoint_dir
from schoolrisk.sources.csv_exports import NULL_TOKENS, split_fields
from schoolrisk.sources.tables import table_path


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of a headed CSV file or folder: file, text, and whether the record is its file's header."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line"), F.col("value").alias("text")))
    odd = (F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))) % 2 == 1
    ensure_checkpoint_dir(spark)
    # one short row per block, kept so that the files are not read again for each use
    blocks = lines.groupBy("file", "block").agg(F.count_if(odd).alias("odd"), F.min("line").alias("first")).checkpoint()
    if blocks.where("odd > 0").isEmpty():
        records = lines.select("file", "block", "line", "text")
    else:
        # quotes in earlier blocks of the file, then those in earlier lines of the block
        earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        counted = blocks.select("file", "block", F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("before"))
        in_block = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
        quotes = F.col("before") + F.coalesce(F.count_if("odd").over(in_block), F.lit(0))
        placed = lines.withColumn("odd", odd).join(broadcast_if_small(counted), ["file", "block"]).withColumn("quotes", quotes)
        single = (F.col("quotes") % 2 == 0) & ~F.col("odd")
        whole = placed.where(single).select("file", "block", "line", "text")
        # of a longer record, the first line opens quotes, so half the number before each of its lines is the record's own
        parts = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
        joined = (placed.where(~single).groupBy("file", F.floor(F.col("quotes") / 2)).agg(parts.alias("parts"))
                  .select("file", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["line"].alias("line"),
                          F.array_join("parts.text", "\n").alias("text")))
        records = whole.unionByName(joined)
    first = F.col("block").eqNullSafe(F.lit(0)) & (F.col("line") == F.col("first"))
    starts = broadcast_if_small(blocks.where("block = 0").select("file", "first"))
    text = F.when(F.endswith("text", F.lit("\r")), F.substr("text", F.lit(1), F.length("text") - 1)).otherwise(F.col("text"))
    return (records.join(starts, "file", "left").select("file", text.alias("text"), F.coalesce(first, F.lit(False)).alias("is_header"))
            .where("text <> ''"))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The export ``name`` from a headed CSV file or folder, with its declared types.

    A record with another number of fields than its file's header, with open
    quotes or with a number that does not parse stops the job.
    """
    records = csv_records(spark, path)
    schema = RAW_TABLES[name]
    header = F.transform(split_fields(F.regexp_replace("text", "^\ufeff", ""))[0], lambda name: F.trim(name))
    # each file's header tells once where its records hold the declared columns; 0 is nowhere
    places = F.transform(F.lit(schema.names), lambda column: F.array_position("header", column).cast("int"))
    headers = (records.where("is_header").select("file", header.alias("header"))
               .select("file", F.size("header").alias("width"), places.alias("places")).checkpoint())
    fields, closed = split_fields(F.col("text"))
    rows = (records.where("not is_header").select("file", fields.alias("fields"), closed.alias("closed"))
            .join(broadcast_if_small(headers), "file"))
    sound = F.col("closed") & (F.size("fields") == F.col("width"))
    checked = F.when(sound, F.col("fields")).otherwise(F.raise_error(F.concat(
        F.lit("malformed record in "), "file", F.lit(": "), F.to_json("fields"))))
    cells = F.transform("places", lambda place: F.when(place > 0, F.get("checked", place - 1)))

    def typed(place: int, field: T.StructField) -> Column:
        text = F.col("cells")[place]
        text = F.when(~text.isin(NULL_TOKENS), text)
        if isinstance(field.dataType, T.IntegralType):
            text = text.cast("decimal(20,0)")  # reads 2021.0 too
        return text.cast(field.dataType).alias(field.name)

    return (rows.select("places", checked.alias("checked")).select(cells.alias("cells"))
            .select(*[typed(place, field) for place, field in enumerate(schema.fields)]))


def import_csv_tables(spark: SparkSession, files: dict[str, str], base_dir: str) -> None:
    """Write each CSV export (table name -> path) as a new table under ``base_dir``."""
    for name, path in files.items():
        read_csv_table(spark, path, name).write.parquet(table_path(base_dir, name))
