"""The prepared table as a CSV hand-off folder.

Spark writes a folder of part files, each with the header line.  Nulls are
written as empty unquoted fields and empty strings as ``""``, so the two
stay distinct on the way back; fields holding commas or quotes are quoted
with doubled quotes; doubles are written with the digits needed to read back the same value.
Reading binds columns by the header names (not by position) and casts them
to the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolrisk.schemas import PREPARED

# A file whose fields may hold line breaks is read by one task, so files stay small.
MAX_RECORDS_PER_FILE = 1_000_000
_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "encoding": "UTF-8", "multiLine": "true"}


def write_prepared_csv(prepared: DataFrame, path: str) -> None:
    """Write the seven prepared columns as a headed CSV folder at a new ``path``."""
    # Spark renders a double with the digits needed to read back the same value.
    cols = [F.col(f.name).cast("string").alias(f.name) for f in PREPARED.fields]
    (prepared.select(*cols).write.options(**_OPTIONS)
             .option("quoteAll", "false")
             .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).csv(path))


# On read, an unquoted empty field is null and a quoted one ("") the empty
# string: the null marker is set to a character that never occurs in the data
# so the parser's null for unquoted empties is the only thing mapped to null.
_READ_OPTIONS = {**_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def read_prepared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared CSV folder back with the declared column types."""
    raw = (spark.read.options(**_READ_OPTIONS).option("inferSchema", "false")
                .option("enforceSchema", "false").csv(path))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PREPARED.fields])
