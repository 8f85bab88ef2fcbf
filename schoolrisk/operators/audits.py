"""Audits of the raw exports: repeats, conflicts, coverage and join effects.

These explain *why* the prepared table looks as it does: which rows are
repeated, which keys were released twice with different values, how network
spellings are recoded, which years exist, how repeated school codes
multiply rows in the socioeconomic join, and which rows miss a match.

Where a report needs a join, both sides are aggregated to one row per key
first, so a hot key (a placeholder school code, the null code) reaches the
join as a single row rather than as all of its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolrisk.functions.columns import nan_to_null, normalize_network
from schoolrisk.operators.joins import broadcast_if_small

# Relative standard deviation of the distinct-count sketch, and the estimate
# below which a group's distinct count is recomputed exactly.
APPROX_DISTINCT_RSD = 0.01
EXACT_BELOW = 1_000
APPROX_ACCURACY = 10_000


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (null equal to null, NaN equal to NaN) and the excess.

    Rows are told apart by 128 bits of hashes over all columns, so a task holds
    and moves a few bytes a row however long its texts are. The hashes skip
    nulls; the list of null columns, hashed too, keeps (null, 1) and (1, null) apart.
    """
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in df.columns])
    digests = [F.xxhash64(F.lit(seed), nulls, *df.columns).alias(f"digest_{seed}") for seed in (1, 2)]
    per_row = df.select(*digests).groupBy("digest_1", "digest_2").agg(F.count(F.lit(1)).alias("c"))
    return per_row.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_rows"),
                       F.count(F.lit(1)).alias("n_distinct")) \
                  .select(F.lit(table_name).alias("table_name"), "n_rows", "n_distinct",
                          (F.col("n_rows") - F.col("n_distinct")).alias("n_extra"))


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _stack([duplicate_rows(df, name) for name, df in tables.items()])


def network_recoding(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and raw network spelling: its normalised value and row count."""
    return _stack([
        df.groupBy("rede").agg(F.count(F.lit(1)).alias("n_rows"))
          .select(F.lit(name).alias("table_name"), "rede",
                  normalize_network("rede").alias("rede_normalizada"), "n_rows")
        for name, df in tables.items()])


def year_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct states per table and year."""
    return _stack([
        df.groupBy("ano").agg(F.count(F.lit(1)).alias("n_rows"),
                              F.count_distinct("sigla_uf").alias("n_states"))
          .select(F.lit(name).alias("table_name"), "ano", "n_rows", "n_states")
        for name, df in tables.items()])


def conflicting_socioeconomic_values(inse: DataFrame) -> DataFrame:
    """School and year keys holding two or more different index values."""
    value = nan_to_null("valor_inse")
    return (inse.groupBy("id_escola", "ano")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_distinct(value).alias("n_values"),
                     F.min(value).alias("min_value"), F.max(value).alias("max_value"))
                .where(F.col("n_values") >= 2))


def rate_release_conflicts(transicao: DataFrame) -> DataFrame:
    """Rate keys released more than once and whether the releases disagree.

    Distinct values count null and NaN as one value each.
    """
    rate = F.col("taxa_evasao_em")
    keys = ["ano", "sigla_uf", "localizacao", "rede"]
    return (transicao.groupBy(*keys)
                     .agg(F.count(F.lit(1)).alias("n_rows"),
                          (F.count_distinct(rate)
                           + F.max(F.when(rate.isNull(), 1).otherwise(0))).cast("bigint")
                          .alias("n_evasao_em"))
                     .where(F.col("n_rows") > 1)
                     .withColumn("conflicting", F.col("n_evasao_em") > 1))


def join_fanout_by_school(quality: DataFrame, socio: DataFrame) -> DataFrame:
    """Per school code of the quality rows: rows on each side and joined rows."""
    q = quality.groupBy("id_escola").agg(F.count(F.lit(1)).alias("quality_rows"))
    s = socio.groupBy(F.col("id_escola").alias("sid")).agg(F.count(F.lit(1)).alias("socio_rows"))
    return (q.join(s, q["id_escola"].eqNullSafe(s["sid"]), "left")
             .select("id_escola", "quality_rows",
                     F.coalesce("socio_rows", F.lit(0)).alias("socio_rows"))
             .withColumn("joined_rows",
                         F.col("quality_rows") * F.greatest(F.col("socio_rows"), F.lit(1))))


def unmatched_schools(quality: DataFrame, socio: DataFrame) -> DataFrame:
    """Per state: quality rows, and those whose school has no socioeconomic row."""
    q = quality.groupBy("sigla_uf", "id_escola").agg(F.count(F.lit(1)).alias("rows"))
    s = socio.select(F.col("id_escola").alias("sid")).distinct().withColumn("hit", F.lit(True))
    flagged = q.join(s, q["id_escola"].eqNullSafe(s["sid"]), "left")
    return (flagged.groupBy("sigla_uf")
                   .agg(F.sum("rows").cast("bigint").alias("quality_rows"),
                        F.coalesce(F.sum(F.when(F.col("hit").isNull(), F.col("rows"))), F.lit(0))
                        .cast("bigint").alias("unmatched_rows"))
                   .withColumn("percent", F.col("unmatched_rows") / F.col("quality_rows") * 100.0))


def unmatched_rate_groups(joined_socio: DataFrame, rates: DataFrame,
                          rates_bound: int | None = None) -> DataFrame:
    """State and network pairs of the joined rows whose rate ends up null, and why."""
    pairs = joined_socio.groupBy("sigla_uf", "rede").agg(F.count(F.lit(1)).alias("n_rows"))
    lookup = broadcast_if_small(rates.select(F.col("sigla_uf").alias("r_uf"),
                                             F.col("rede").alias("r_rede"),
                                             "taxa_evasao_historica", F.lit(True).alias("found")),
                                upper_bound=rates_bound)
    matched = pairs.join(lookup, (pairs["sigla_uf"] == lookup["r_uf"])
                         & (pairs["rede"] == lookup["r_rede"]), "left")
    reason = (F.when(F.col("sigla_uf").isNull() | F.col("rede").isNull(), F.lit("null_key"))
               .when(F.col("found").isNull(), F.lit("no_group"))
               .otherwise(F.lit("no_value")))
    return (matched.where(F.col("taxa_evasao_historica").isNull())
                   .select("sigla_uf", "rede", "n_rows", reason.alias("reason")))


def quality_index_by_year_state(ideb: DataFrame) -> DataFrame:
    """Rows, reported values, mean index and distinct schools per year, state, network."""
    value = nan_to_null("ideb")
    return (ideb.select("ano", "sigla_uf", normalize_network("rede").alias("rede"),
                        "id_escola", value.alias("ideb"))
                .groupBy("ano", "sigla_uf", "rede")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.count("ideb").alias("n_ideb"),
                     F.avg("ideb").alias("mean_ideb"),
                     F.count_distinct("id_escola").alias("distinct_schools")))


def approx_quartiles_by_state(ideb: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Sketch-based quartiles of the quality index per state."""
    value = nan_to_null("ideb")
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return (ideb.select("sigla_uf", value.alias("v"))
                .where(F.col("sigla_uf").isNotNull() & F.col("v").isNotNull())
                .groupBy("sigla_uf")
                .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                .select("sigla_uf", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                        F.col("q")[2].alias("q3")))


def approx_distinct_schools_by_state(ideb: DataFrame, rsd: float = APPROX_DISTINCT_RSD,
                                     exact_below: int = EXACT_BELOW) -> DataFrame:
    """Distinct schools per state: a HyperLogLog estimate, exact for small states.

    States whose estimate is below ``exact_below`` are recounted exactly;
    their rows are few by construction, so the recount is cheap, and the
    large states never build an exact distinct set.  The list of small
    states is broadcast after a check of its size, so rows of large states are
    dropped where they are read instead of being shuffled by state.
    """
    rows = ideb.select("sigla_uf", "id_escola").where(F.col("sigla_uf").isNotNull())
    approx = rows.groupBy("sigla_uf").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id_escola", rsd).alias("estimate"))
    small = approx.where(F.col("estimate") < exact_below).select("sigla_uf")
    exact = (rows.join(broadcast_if_small(small), "sigla_uf", "left_semi")
                 .groupBy("sigla_uf").agg(F.count_distinct("id_escola").alias("exact")))
    return (approx.join(exact, "sigla_uf", "left")
                  .select("sigla_uf", "n_rows",
                          F.coalesce("exact", "estimate").cast("bigint").alias("approx_schools")))
