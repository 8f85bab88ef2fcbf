"""Dashboard summaries over the prepared table.

Each function is one aggregate (partial aggregation happens before the
shuffle) whose output is small: one row, or one row per state, network or
state and network.  Null group keys are dropped where the dashboard drops
them; row counts always count rows, not distinct schools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolrisk.functions.columns import pearson, percent_of, round_half_even
from schoolrisk.schemas import FEATURES, LABEL


def at_risk_schools(prepared: DataFrame) -> DataFrame:
    """Rows flagged at high dropout risk, unchanged."""
    return prepared.where(F.col(LABEL) == 1)


def overview_kpis(prepared: DataFrame) -> DataFrame:
    """Rows, rows at risk, mean dropout rate and mean quality index."""
    return prepared.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(LABEL) == 1).alias("at_risk"),
        F.avg("taxa_evasao_historica").alias("mean_rate"),
        F.avg("ideb").alias("mean_ideb"),
    )


def risk_by_state(prepared: DataFrame) -> DataFrame:
    """Rows at risk per state (null state left out)."""
    return (prepared.where(F.col("sigla_uf").isNotNull())
                    .groupBy("sigla_uf")
                    .agg(F.coalesce(F.sum(LABEL), F.lit(0)).cast("bigint").alias("at_risk")))


def risk_share_by_network(prepared: DataFrame) -> DataFrame:
    """Each network's share of all rows at risk.

    The total is a window over the already grouped rows (one per network),
    so the single-partition window only ever sees a handful of rows.
    """
    per_network = (prepared.where(F.col("rede").isNotNull())
                           .groupBy("rede")
                           .agg(F.coalesce(F.sum(LABEL), F.lit(0)).cast("bigint").alias("at_risk")))
    total = F.sum("at_risk").over(Window.partitionBy())
    return per_network.select("rede", "at_risk",
                              F.try_divide(F.col("at_risk").cast("double"),
                                           F.when(total > 0, total).cast("double")).alias("share"))


def state_risk_summary(prepared: DataFrame) -> DataFrame:
    """Per state: rows at risk, mean rate, rows with a school code, percent at risk."""
    return (prepared.where(F.col("sigla_uf").isNotNull())
                    .groupBy(F.col("sigla_uf").alias("Estado"))
                    .agg(F.coalesce(F.sum(LABEL), F.lit(0)).cast("bigint").alias("Escolas_Risco"),
                         F.avg("taxa_evasao_historica").alias("Taxa_Media_Evasao"),
                         F.count("id_escola").alias("Total_Escolas"))
                    .withColumn("Percentual_Risco",
                                percent_of("Escolas_Risco", F.when(F.col("Total_Escolas") > 0,
                                                                   F.col("Total_Escolas")))))


def state_risk_ranking(prepared: DataFrame) -> DataFrame:
    """States by percent at risk, highest first, ties by state code.

    The ranking window runs over the per-state summary (at most one row
    per state), never over school rows.
    """
    summary = state_risk_summary(prepared)
    order = Window.orderBy(F.col("Percentual_Risco").desc_nulls_last(), F.col("Estado").asc())
    return summary.select(F.row_number().over(order).cast("int").alias("posicao"),
                          "Estado", "Escolas_Risco", "Taxa_Media_Evasao", "Total_Escolas",
                          "Percentual_Risco")


def network_comparison(prepared: DataFrame) -> DataFrame:
    """Public versus private networks, doubles rounded half-even to two decimals.

    ``Percentual_Risco`` is a 0-1 fraction here (a 0-100 percent per state).
    """
    r = round_half_even
    return (prepared.where(F.col("rede").isNotNull())
                    .groupBy("rede")
                    .agg(F.coalesce(F.sum(LABEL), F.lit(0)).cast("bigint").alias("Escolas_Risco"),
                         r(F.avg(LABEL)).alias("Percentual_Risco"),
                         r(F.avg("taxa_evasao_historica")).alias("Taxa_Media_Evasao"),
                         r(F.avg("ideb")).alias("IDEB_Medio"),
                         r(F.avg("nivel_socioeconomico")).alias("NSE_Medio"),
                         F.count("id_escola").alias("Total_Escolas")))


def state_network_risk(prepared: DataFrame) -> DataFrame:
    """Rows, rows at risk, percent at risk and mean index per state and network."""
    return (prepared.where(F.col("sigla_uf").isNotNull() & F.col("rede").isNotNull())
                    .groupBy("sigla_uf", "rede")
                    .agg(F.count(F.lit(1)).alias("n_rows"),
                         F.coalesce(F.sum(LABEL), F.lit(0)).cast("bigint").alias("at_risk"),
                         F.avg("ideb").alias("mean_ideb"))
                    .select("sigla_uf", "rede", "n_rows", "at_risk",
                            percent_of("at_risk", "n_rows").alias("percent"), "mean_ideb"))


def correlation_matrix(prepared: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of columns, in a single aggregate.

    One pass computes every pair's regression sums; the one-row result is
    unpivoted into long form with ``inline``.
    """
    cols = columns or [*FEATURES, LABEL]
    cells = []
    for a in cols:
        for b in cols:
            first, second = sorted((a, b))  # one formula for both orders, so r(a, b) equals r(b, a)
            r = pearson(F.col(first).cast("double"), F.col(second).cast("double"))
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  r.alias("r")))
    return prepared.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def factor_ranking(prepared: DataFrame, features: list[str] | None = None,
                   label: str = LABEL) -> DataFrame:
    """Features by absolute correlation with the label, strongest first."""
    feats = features or FEATURES
    cells = [F.struct(F.lit(f).alias("factor"),
                      F.abs(pearson(F.col(f).cast("double"), F.col(label).cast("double")))
                      .alias("abs_r")) for f in feats]
    per_factor = prepared.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    order = Window.orderBy(F.col("abs_r").desc_nulls_last(), F.col("factor").asc())
    return per_factor.select(F.row_number().over(order).cast("int").alias("posicao"),
                             "factor", "abs_r")


def distinct_values(prepared: DataFrame, columns: tuple[str, ...] = ("sigla_uf", "rede")) -> DataFrame:
    """Distinct values (null included) of the simulator's selection columns."""
    parts = [prepared.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
             .distinct() for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _long_values(prepared: DataFrame, variables: list[str], by: str) -> DataFrame:
    """(variable, group, value) rows for the non-null values of each variable."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
        for v in variables]))
    return (prepared.select(F.col(by), stacked.alias("kv"))
                    .select(F.col("kv.variable").alias("variable"), F.col(by),
                            F.col("kv.value").alias("value"))
                    .where(F.col("value").isNotNull()))


def box_stats(prepared: DataFrame, variables: list[str] | None = None,
              by: str = LABEL) -> DataFrame:
    """Box-plot quartiles (Hazen positions) and whiskers per variable and group.

    Values are first reduced to counts per distinct value, so the ranking
    window sorts distinct values rather than rows and no group's raw rows
    are gathered into one task.  The quartile at zero-based position
    ``h = n*p - 0.5`` (clamped to [0, n-1]) interpolates the values at ranks
    floor(h) and floor(h)+1, read off cumulative counts.
    """
    variables = variables or ["ideb", "nivel_socioeconomico"]
    counts = (_long_values(prepared, variables, by)
              .groupBy("variable", by, "value").agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy("variable", by).orderBy("value")
    ranked = (counts.withColumn("cum", F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                    .withColumn("n", F.sum("cnt").over(Window.partitionBy("variable", by)))
                    .withColumn("first_rank", F.col("cum") - F.col("cnt")))

    def value_at_rank(rank: F.Column) -> F.Column:
        # value whose rank span [first_rank, cum) holds ``rank``
        return F.min(F.when((F.col("first_rank") <= rank) & (rank < F.col("cum")), F.col("value")))

    aggs = [F.first("n").alias("n")]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        h = F.least(F.greatest(F.col("n") * F.lit(p) - F.lit(0.5), F.lit(0.0)),
                    F.col("n") - F.lit(1)).cast("double")
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("n") - 1)
        aggs += [value_at_rank(lo).alias(f"{name}_lo"), value_at_rank(hi).alias(f"{name}_hi"),
                 F.first(h - lo).alias(f"{name}_frac")]
    quart = ranked.groupBy("variable", by).agg(*aggs)
    for name in ("q1", "median", "q3"):
        quart = quart.withColumn(name, F.col(f"{name}_lo") + F.col(f"{name}_frac")
                                 * (F.col(f"{name}_hi") - F.col(f"{name}_lo")))
    quart = quart.select("variable", by, "n", "q1", "median", "q3")
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("variable", by, (F.col("q1") - 1.5 * iqr).alias("lo_fence"),
                          (F.col("q3") + 1.5 * iqr).alias("hi_fence"))
    whiskers = (counts.join(F.broadcast(fences), ["variable", by])
                      .groupBy("variable", by)
                      .agg(F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value")))
                           .alias("whisker_lo"),
                           F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value")))
                           .alias("whisker_hi")))
    return (quart.join(whiskers, ["variable", by])
                 .select("variable", F.col(by).cast("int").alias(by), "n", "q1", "median", "q3",
                         "whisker_lo", "whisker_hi"))


def box_outliers(prepared: DataFrame, variables: list[str] | None = None,
                 by: str = LABEL) -> DataFrame:
    """Rows beyond the whiskers, one row per row and variable.

    The box statistics hold one row per variable and group, so they are
    broadcast to the scan of the prepared rows.
    """
    variables = variables or ["ideb", "nivel_socioeconomico"]
    stats = box_stats(prepared, variables, by).select("variable", by, "whisker_lo", "whisker_hi")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
        for v in variables]))
    long_rows = (prepared.select(F.col(by), "id_escola", stacked.alias("kv"))
                         .select(F.col("kv.variable").alias("variable"), F.col(by), "id_escola",
                                 F.col("kv.value").alias("value"))
                         .where(F.col("value").isNotNull()))
    return (long_rows.join(F.broadcast(stats), ["variable", by])
                     .where((F.col("value") < F.col("whisker_lo"))
                            | (F.col("value") > F.col("whisker_hi")))
                     .select("variable", F.col(by).cast("int").alias(by), "id_escola", "value"))


def state_year_risk_trend(by_year: DataFrame) -> DataFrame:
    """Per quality year and state: rows, rows at risk and percent at risk."""
    return (by_year.where(F.col("sigla_uf").isNotNull())
                   .groupBy("ano", "sigla_uf")
                   .agg(F.count(F.lit(1)).alias("n_rows"),
                        F.coalesce(F.sum(LABEL), F.lit(0)).cast("bigint").alias("at_risk"))
                   .withColumn("percent", percent_of("at_risk", "n_rows")))


def school_risk_history(by_year: DataFrame) -> DataFrame:
    """Per school code: years present, years with a row at risk, first and last year.

    Rows are first folded to one per school and year (partial aggregation
    before the shuffle), so a code with many rows per year moves as a few
    rows.
    """
    per_year = (by_year.where(F.col("id_escola").isNotNull())
                       .groupBy("id_escola", "ano").agg(F.max(LABEL).alias("risk")))
    return (per_year.groupBy("id_escola")
                    .agg(F.count(F.lit(1)).alias("years_present"),
                         F.count_if(F.col("risk") == 1).alias("years_at_risk"),
                         F.min("ano").alias("first_year"), F.max("ano").alias("last_year"),
                         F.max(F.when(F.col("risk") == 1, F.col("ano"))).alias("last_year_at_risk")))
