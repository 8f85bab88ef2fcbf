"""One agreed state, municipality and network per school code.

Schools are typed anew in every edition of both exports, so a code may come
with several spellings, places or networks. The value found on most of its rows
wins; ties go to the value of the latest year, then to the smallest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolrisk.functions.columns import normalize_network

DESCRIPTION = ["sigla_uf", "id_municipio", "rede"]


def cleaned(table: DataFrame) -> DataFrame:
    """Code, year and cleaned description of the rows that have a code; empty text is null."""
    return table.where(F.col("id_escola").isNotNull()).select(
        "id_escola", "ano", F.nullif(F.upper(F.trim("sigla_uf")), F.lit("")).alias("sigla_uf"), "id_municipio",
        F.nullif(normalize_network(F.trim("rede")), F.lit("")).alias("rede"))


def school_registry(quality: DataFrame, socioeconomic: DataFrame) -> DataFrame:
    """One row per school code: agreed values, years, and how many rows and values disagree.

    Rows are first counted per code and description, before any shuffle, so a
    placeholder code with very many rows moves as its few descriptions.
    """
    found = (cleaned(quality).unionByName(cleaned(socioeconomic)).groupBy("id_escola", *DESCRIPTION)
             .agg(F.count(F.lit(1)).alias("rows"), F.min("ano").alias("first"), F.max("ano").alias("last")))
    # One entry per described column; only the entry's own column is set.
    entries = F.explode(F.array(*[F.struct(F.lit(name).alias("about"), *[
        (F.col(c) if c == name else F.lit(None)).alias(c) for c in DESCRIPTION]) for name in DESCRIPTION]))
    values = (found.select("id_escola", "rows", "first", "last", entries.alias("entry"))
              .select("id_escola", "rows", "first", "last", "entry.*").groupBy("id_escola", "about", *DESCRIPTION)
              .agg(F.sum("rows").alias("rows"), F.min("first").alias("first"), F.max("last").alias("last")))

    def agreed(name: str) -> Column:
        order = F.struct(-F.col("rows"), -F.col("last"), F.col(name).alias("value"))
        return F.min(F.when(F.col(name).isNotNull(), order))["value"].alias(name)

    schools = values.groupBy("id_escola").agg(
        *[agreed(name) for name in DESCRIPTION], F.sum(F.when(F.col("about") == "rede", F.col("rows"))).alias("n_rows"),
        F.min("first").alias("first_year"), F.max("last").alias("last_year"),
        F.count("sigla_uf").alias("n_states"), F.count("id_municipio").alias("n_municipalities"), F.count("rede").alias("n_networks"))
    fits = F.col("f.sigla_uf").eqNullSafe(F.col("s.sigla_uf")) & F.col("f.rede").eqNullSafe(F.col("s.rede"))
    off = (found.alias("f").join(schools.alias("s"), "id_escola").where(~fits)
           .groupBy("id_escola").agg(F.sum("f.rows").alias("n_off")))
    return schools.join(off, "id_escola", "left").fillna(0, ["n_off"])
