"""Preparation: three raw exports to the labelled school table.

The steps, each a DataFrame -> DataFrame function so they can be reused and
tested on their own:

1. ``quality_index_year``   quality rows of one year, networks normalised
2. ``socioeconomic_year``   socioeconomic rows of one survey year
3. ``regional_rate_mean``   mean secondary dropout rate per state and network
4. ``join_socioeconomic``   left join on school code, null matching null
5. ``join_regional_rate``   left lookup of the regional rate
6. ``imputation_means``     fill values, computed once over the joined rows
7. ``adaptive_threshold``   20, or the exact median rate when no rate exceeds 20
8. ``label_rows``           fill, then label rows strictly above the threshold

Table-wide scalars (the three means, then the threshold) are computed in one
aggregate each and applied as literals, so every row sees exactly the same
value whatever the partitioning.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolrisk.functions.columns import nan_to_null, normalize_network
from schoolrisk.operators.joins import HOT_KEY_ROWS, broadcast_if_small, null_safe_left_join
from schoolrisk.schemas import PREPARED_COLUMNS

QUALITY_YEAR = 2021
SOCIOECONOMIC_YEAR = 2015
RATE_YEAR = 2021
FIXED_THRESHOLD = 20.0


def quality_index_year(ideb: DataFrame, year: int = QUALITY_YEAR) -> DataFrame:
    """Quality-index rows of one year: school, index, state and network."""
    return (ideb.where(F.col("ano") == F.lit(year))
                .select("id_escola",
                        nan_to_null("ideb").alias("ideb"),
                        "sigla_uf",
                        normalize_network("rede").alias("rede")))


def socioeconomic_year(inse: DataFrame, year: int = SOCIOECONOMIC_YEAR) -> DataFrame:
    """Socioeconomic rows of one survey year, renamed for the join."""
    return (inse.where(F.col("ano") == F.lit(year))
                .select("id_escola", nan_to_null("valor_inse").alias("nivel_socioeconomico")))


def regional_rate_mean(transicao: DataFrame, year: int = RATE_YEAR) -> DataFrame:
    """Unweighted mean secondary dropout rate per state and normalised network.

    Every row of the year counts (all locations, repeats included); groups
    with a null state or network are dropped, and a group whose rates are
    all missing keeps a null mean.
    """
    rate = nan_to_null("taxa_evasao_em")
    return (transicao.where(F.col("ano") == F.lit(year))
                     .select("sigla_uf", normalize_network("rede").alias("rede"),
                             rate.alias("taxa"))
                     .where(F.col("sigla_uf").isNotNull() & F.col("rede").isNotNull())
                     .groupBy("sigla_uf", "rede")
                     .agg(F.avg("taxa").alias("taxa_evasao_historica"),
                          F.count(F.lit(1)).alias("n_rows"),
                          F.count("taxa").alias("n_values")))


def join_socioeconomic(quality: DataFrame, socio: DataFrame,
                       hot_key_rows: int = HOT_KEY_ROWS,
                       quality_rows_bound: int | None = None) -> DataFrame:
    """Attach the socioeconomic index by school code, keeping every match."""
    joined = null_safe_left_join(quality.select("id_escola", "ideb", "sigla_uf", "rede"),
                                 socio.select("id_escola", "nivel_socioeconomico"),
                                 "id_escola", ["nivel_socioeconomico"],
                                 hot_key_rows=hot_key_rows,
                                 left_rows_bound=quality_rows_bound)
    return joined.select("id_escola", "ideb", "sigla_uf", "rede", "nivel_socioeconomico")


def join_regional_rate(schools: DataFrame, rates: DataFrame,
                       rates_bound: int | None = None) -> DataFrame:
    """Look up the regional rate by state and network; nulls never match.

    ``rates_bound`` bounds the lookup's rows (for example the row count of
    the transition export it is aggregated from)."""
    lookup = broadcast_if_small(rates.select("sigla_uf", "rede", "taxa_evasao_historica"),
                                upper_bound=rates_bound)
    return (schools.join(lookup, ["sigla_uf", "rede"], "left")
                   .select("id_escola", "ideb", "sigla_uf", "rede",
                           "nivel_socioeconomico", "taxa_evasao_historica"))


@dataclass(frozen=True)
class FillValues:
    mean_ideb: float | None
    mean_nse: float | None
    mean_rate: float | None
    filled_ideb: int
    filled_nse: int
    filled_rate: int


def imputation_means_frame(joined: DataFrame) -> DataFrame:
    """One row: the three column means and how many nulls each fills."""
    return joined.agg(
        F.avg("ideb").alias("mean_ideb"),
        F.avg("nivel_socioeconomico").alias("mean_nse"),
        F.avg("taxa_evasao_historica").alias("mean_rate"),
        F.count_if(F.col("ideb").isNull()).alias("filled_ideb"),
        F.count_if(F.col("nivel_socioeconomico").isNull()).alias("filled_nse"),
        F.count_if(F.col("taxa_evasao_historica").isNull()).alias("filled_rate"),
    )


def imputation_means(joined: DataFrame) -> FillValues:
    """Collect the fill values once (a single one-row action)."""
    row = imputation_means_frame(joined).first()
    return FillValues(**row.asDict())


def fill_missing(joined: DataFrame, fill: FillValues) -> DataFrame:
    """Replace nulls in the three features by their precomputed means."""
    def filled(name: str, value: float | None):
        return F.coalesce(F.col(name), F.lit(value).cast("double")).alias(name)
    return joined.select("id_escola", filled("ideb", fill.mean_ideb), "sigla_uf", "rede",
                         filled("nivel_socioeconomico", fill.mean_nse),
                         filled("taxa_evasao_historica", fill.mean_rate))


@dataclass(frozen=True)
class Threshold:
    max_rate: float | None
    used_median: bool
    threshold: float


def choose_threshold(filled: DataFrame, fixed: float = FIXED_THRESHOLD,
                     rate: str = "taxa_evasao_historica") -> Threshold:
    """The fixed threshold, or the exact median when no rate exceeds it.

    Maximum and median come from one aggregate.  ``median`` is exact and
    keeps one counter per distinct value, which is small here because the
    filled rate takes one value per state and network (plus the fill mean).
    """
    row = filled.agg(F.max(rate).alias("max_rate"), F.median(rate).alias("median")).first()
    max_rate = row["max_rate"]
    used_median = max_rate is not None and max_rate <= fixed
    threshold = float(row["median"]) if used_median else float(fixed)
    return Threshold(max_rate, used_median, threshold)


def label_rows(filled: DataFrame, threshold: float,
               rate: str = "taxa_evasao_historica") -> DataFrame:
    """``alta_evasao`` is 1 when the rate is strictly above the threshold."""
    label = F.when(F.col(rate) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return filled.withColumn("alta_evasao", label).select(*PREPARED_COLUMNS)


def threshold_effect(filled: DataFrame, chosen: Threshold,
                     rate: str = "taxa_evasao_historica") -> DataFrame:
    """One row describing the chosen threshold and how many rows it labels."""
    t = F.lit(chosen.threshold)
    return filled.agg(
        F.count_if(F.col(rate) == t).alias("at_threshold"),
        F.count_if(F.col(rate) > t).alias("at_risk"),
    ).select(F.lit(chosen.max_rate).cast("double").alias("max_rate"),
             F.lit(chosen.used_median).alias("used_median"),
             t.cast("double").alias("threshold"),
             "at_threshold", "at_risk")


@dataclass(frozen=True)
class Prepared:
    """The labelled table plus the scalars that produced it."""
    table: DataFrame
    fill: FillValues
    threshold: Threshold

    def stats(self) -> dict:
        return {**asdict(self.fill), **asdict(self.threshold)}


def joined_schools(ideb: DataFrame, inse: DataFrame, transicao: DataFrame, *,
                   quality_year: int = QUALITY_YEAR, socio_year: int = SOCIOECONOMIC_YEAR,
                   rate_year: int = RATE_YEAR, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Quality rows with their socioeconomic matches and regional rate, unfilled."""
    quality = quality_index_year(ideb, quality_year)
    socio = socioeconomic_year(inse, socio_year)
    rates = regional_rate_mean(transicao, rate_year)
    # Parquet counts are answered from file footers, without reading rows
    bound = ideb.count()
    return join_regional_rate(join_socioeconomic(quality, socio, hot_key_rows, bound), rates,
                              rates_bound=transicao.count())


def prepare_schools(ideb: DataFrame, inse: DataFrame, transicao: DataFrame, *,
                    quality_year: int = QUALITY_YEAR, socio_year: int = SOCIOECONOMIC_YEAR,
                    rate_year: int = RATE_YEAR, fixed_threshold: float = FIXED_THRESHOLD,
                    hot_key_rows: int = HOT_KEY_ROWS, materialize=None) -> Prepared:
    """The full preparation.  ``materialize`` may cut the joined plan's lineage
    (for example ``DataFrame.checkpoint``) before the two scalar passes."""
    joined = joined_schools(ideb, inse, transicao, quality_year=quality_year,
                            socio_year=socio_year, rate_year=rate_year,
                            hot_key_rows=hot_key_rows)
    if materialize is not None:
        joined = materialize(joined)
    fill = imputation_means(joined)
    filled = fill_missing(joined, fill)
    chosen = choose_threshold(filled, fixed_threshold)
    return Prepared(label_rows(filled, chosen.threshold), fill, chosen)


BACKFILL_YEARS = tuple(range(2007, 2022, 2))


def prepare_schools_by_year(ideb: DataFrame, inse: DataFrame, transicao: DataFrame, *,
                            years: tuple[int, ...] = BACKFILL_YEARS,
                            socio_year: int = SOCIOECONOMIC_YEAR,
                            fixed_threshold: float = FIXED_THRESHOLD,
                            hot_key_rows: int = HOT_KEY_ROWS, materialize=None) -> DataFrame:
    """The labelled table for several quality years at once, each year on its own.

    Rather than looping over years on the driver, the year is a key of one
    plan: rates are averaged per year, state and network; fill means, the
    maximum rate and its median are aggregated per year (one small row per
    year, joined back); so one year's rows never influence another's.  The
    means are computed once, so threshold and labels see the same values.
    The quality year and the rate year are the same year.  ``materialize``
    may cut the joined rows' lineage (for example ``DataFrame.checkpoint``)
    so the three passes over them do not repeat the joins.
    """
    quality = (ideb.where(F.col("ano").isin(*years))
                   .select("ano", "id_escola", nan_to_null("ideb").alias("ideb"), "sigla_uf",
                           normalize_network("rede").alias("rede")))
    socio = socioeconomic_year(inse, socio_year)
    rate = nan_to_null("taxa_evasao_em")
    rates = (transicao.where(F.col("ano").isin(*years))
                      .select("ano", "sigla_uf", normalize_network("rede").alias("rede"),
                              rate.alias("taxa"))
                      .where(F.col("sigla_uf").isNotNull() & F.col("rede").isNotNull())
                      .groupBy("ano", "sigla_uf", "rede")
                      .agg(F.avg("taxa").alias("taxa_evasao_historica")))
    joined = null_safe_left_join(quality, socio, "id_escola", ["nivel_socioeconomico"],
                                 hot_key_rows=hot_key_rows, left_rows_bound=ideb.count())
    joined = joined.join(broadcast_if_small(rates, upper_bound=transicao.count()),
                         ["ano", "sigla_uf", "rede"], "left")
    if materialize is not None:
        joined = materialize(joined)
    means = joined.groupBy("ano").agg(F.avg("ideb").alias("m_ideb"),
                                      F.avg("nivel_socioeconomico").alias("m_nse"),
                                      F.avg("taxa_evasao_historica").alias("m_rate"))
    means = ideb.sparkSession.createDataFrame(means.collect(), means.schema)
    # one row per requested year: the year filter bounds both lookups
    filled = (joined.join(F.broadcast(means), "ano")
                    .select("ano", "id_escola", F.coalesce("ideb", "m_ideb").alias("ideb"),
                            "sigla_uf", "rede",
                            F.coalesce("nivel_socioeconomico", "m_nse").alias("nivel_socioeconomico"),
                            F.coalesce("taxa_evasao_historica", "m_rate")
                            .alias("taxa_evasao_historica")))
    fixed = F.lit(float(fixed_threshold))
    thresholds = (filled.groupBy("ano")
                        .agg(F.max("taxa_evasao_historica").alias("max_rate"),
                             F.median("taxa_evasao_historica").alias("median_rate"))
                        .select("ano", F.when(F.col("max_rate") <= fixed, F.col("median_rate"))
                                .otherwise(fixed).alias("threshold")))
    labelled = filled.join(F.broadcast(thresholds), "ano").withColumn(
        "alta_evasao", F.when(F.col("taxa_evasao_historica") > F.col("threshold"), F.lit(1))
        .otherwise(F.lit(0)).cast("int"))
    return labelled.select("ano", *PREPARED_COLUMNS)
