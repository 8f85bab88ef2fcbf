"""Raw CSV export lines to typed quality-index and socioeconomic rows.

The exports arrive as text, one row per line with its file name and line
number.  Line 1 of each file is its header; files differ in column order and
set.  Parsing is done with built-in expressions on the executors:

* one trailing carriage return is dropped and empty lines are skipped;
* a line is split into fields with a regular expression that honours double
  quotes (a quoted field may hold commas; a doubled quote is one quote);
  a line the pattern cannot consume entirely has unbalanced quotes;
* each data line meets its file's header through a join on the file name
  (broadcast when the header table is provably small, otherwise a shuffle
  join in which files with very many lines are salted, so one very large
  file does not land in one task), and fields bind to header names by
  position lookup, so absent columns read as null;
* the tokens empty, NA, NaN, null and N/A are null; integer columns accept
  a ``.0`` suffix, decimal columns need a dot decimal separator.

Every line gets a ``reason``: null for a parsed row, otherwise why it was
quarantined (wrong field count, unbalanced quotes, unparsable number, no
header).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolrisk.operators.joins import BROADCAST_MAX_ROWS, null_safe_left_join

SMALL_INPUT_LINES = 1_000_000
NULL_TOKENS = ["", "NA", "NaN", "null", "N/A"]
INTEGER_COLUMNS = {"ano": "int", "id_municipio": "bigint", "id_escola": "bigint"}
DECIMAL_COLUMNS = ["ideb", "projecao", "valor_inse"]
TEXT_COLUMNS = ["sigla_uf", "rede", "ensino", "anos_escolares", "tipo_localizacao", "no_entidade"]
OUTPUT_COLUMNS = ["arquivo", "linha", "tipo", "ano", "sigla_uf", "id_municipio", "id_escola",
                  "rede", "ensino", "anos_escolares", "ideb", "projecao", "tipo_localizacao",
                  "valor_inse", "no_entidade"]

# One field followed by its terminating comma (a comma is appended to each line).
# Quotes are special only at the start of a field; possessive repeats keep very
# long fields from exhausting the regex engine's stack.
_FIELD = r'("(?:[^"]|"")*+"|(?!")[^,]*+),'
_INTEGER = r"^[+-]?[0-9]+(\.0*)?$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_text(texto: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(texto.endswith("\r"), F.expr("substring(texto, 1, length(texto) - 1)")) \
            .otherwise(texto)


def split_fields(line: Column) -> tuple[Column, Column]:
    """(fields, well_formed): unquoted fields of a line, and whether the
    quote-aware pattern consumed the whole line. A line without quotes,
    as most are, is cut at its commas."""
    terminated = F.concat(line, F.lit(","))
    plain = ~F.contains(line, F.lit('"'))
    raw = F.regexp_extract_all(terminated, F.lit(_FIELD), 1)
    fields = F.when(plain, F.split(line, ",", -1)).otherwise(F.transform(raw, _unquote))
    well_formed = F.when(plain, F.lit(True)).otherwise(F.regexp_replace(terminated, _FIELD, "") == F.lit(""))
    return fields, well_formed


def _unquote(x: Column) -> Column:
    """A field without its enclosing quotes, doubled quotes read as one."""
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = x.substr(F.lit(2), F.length(x) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)


def classify_lines(lines: DataFrame, lines_bound: int | None = None,
                   max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every non-empty line with its parse: typed columns and a ``reason``.

    Header lines (line 1) are not returned; data lines of a file without a
    header get reason ``no_header``.  ``lines_bound`` (for example the
    export's footer row count) bounds the number of header lines.
    """
    # Parsing is per-line CPU work: spread a small input, which may lie in one
    # partition, over all cores. A large export has many partitions already.
    if lines_bound is not None and lines_bound <= SMALL_INPUT_LINES:
        lines = lines.repartition(lines.sparkSession.sparkContext.defaultParallelism)
    cleaned = (lines.select("arquivo", "linha", clean_text(F.col("texto")).alias("texto"))
                    .where(F.col("texto") != ""))
    fields, well_formed = split_fields(F.col("texto"))
    tokenised = cleaned.select("arquivo", "linha", fields.alias("fields"),
                               well_formed.alias("well_formed"))
    # one header per file (the smallest, should a file repeat its line 1)
    headers = (tokenised.where(F.col("linha") == 1).groupBy("arquivo")
                        .agg(F.min("fields").alias("header")))
    data = tokenised.where(F.col("linha") != 1)
    few = lines_bound is not None and lines_bound <= max_broadcast_rows
    if few or headers.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        bound = data.join(F.broadcast(headers), "arquivo", "left")
    else:
        # too many files to broadcast: a shuffle join in which files with very
        # many lines are salted over buckets sized by their line counts
        bound = null_safe_left_join(data, headers, "arquivo", ["header"])

    def field(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        value = F.when(pos > 0, F.try_element_at(F.col("fields"), F.greatest(pos, F.lit(1))))
        return F.when(~value.isin(*NULL_TOKENS), value)

    values = {name: field(name) for name in [*INTEGER_COLUMNS, *DECIMAL_COLUMNS, *TEXT_COLUMNS]}
    bad_number = F.lit(None).cast("string")
    for name in reversed([*INTEGER_COLUMNS, *DECIMAL_COLUMNS]):
        pattern = _INTEGER if name in INTEGER_COLUMNS else _DECIMAL
        number = (F.regexp_extract(values[name], r"^([+-]?[0-9]+)", 1).try_cast(INTEGER_COLUMNS[name])
                  if name in INTEGER_COLUMNS else values[name].try_cast("double"))
        invalid = values[name].isNotNull() & (~values[name].rlike(pattern) | number.isNull())
        bad_number = F.when(invalid, F.lit(f"bad_number:{name}")).otherwise(bad_number)
    reason = (F.when(F.col("header").isNull(), F.lit("no_header"))
               .when(~F.col("well_formed"), F.lit("unbalanced_quotes"))
               .when(F.size("fields") != F.size("header"), F.lit("field_count"))
               .otherwise(bad_number))
    # try_cast: a rejected line's bad value must not fail the whole job.
    typed = [F.regexp_extract(values[n], r"^([+-]?[0-9]+)", 1).try_cast(t).alias(n)
             for n, t in INTEGER_COLUMNS.items()]
    typed += [values[n].try_cast("double").alias(n) for n in DECIMAL_COLUMNS]
    typed += [values[n].alias(n) for n in TEXT_COLUMNS]
    out = bound.select("arquivo", "linha",
                       F.substring_index("arquivo", "_", 1).alias("tipo"),
                       *typed, reason.alias("reason"))
    return out.select(*OUTPUT_COLUMNS, "reason")


def parsed_rows(classified: DataFrame) -> DataFrame:
    """Lines that parsed, in the published column layout."""
    return classified.where(F.col("reason").isNull()).select(*OUTPUT_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """File, line number and reason of each rejected line."""
    return classified.where(F.col("reason").isNotNull()).select("arquivo", "linha", "reason")
