"""What-if requests and the simulator grid.

The request log holds re-sent copies and revisions of each request.  The
current version of a request is the one with the latest request time; copies
of one version are identical, so any of them stands for it.

The simulator's controls (quality index 0-10 in steps of 0.1, socioeconomic
level 30-80 in steps of 1, each observed state and network) become a grid
table that is scored in one batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolrisk.functions.columns import nan_to_null

# Defaults of the simulator's controls, used for missing request inputs.
DEFAULT_IDEB = 5.0
DEFAULT_NSE = 50.0
# The simulator's control ranges: quality 0.0..10.0 by 0.1, level 30..80 by 1.
IDEB_STEPS = 100
IDEB_DIVISOR = 10.0
NSE_MIN, NSE_MAX = 30, 80

REQUEST_COLUMNS = ["cenario_id", "solicitado_em", "recebido_em", "analista", "sigla_uf", "rede",
                   "ideb", "nivel_socioeconomico", "taxa_evasao_historica", "observacao"]
# What encoding and scoring need of a request.
MODEL_COLUMNS = ["cenario_id", "solicitado_em", "sigla_uf", "rede", "ideb", "nivel_socioeconomico",
                 "taxa_evasao_historica"]


def latest_scenario_requests(cenarios: DataFrame, columns: list[str] = REQUEST_COLUMNS) -> DataFrame:
    """One row per request id: ``columns`` of its latest version, version and row counts.

    Copies are first folded into one row per version (partial aggregation
    before the shuffle), then each id keeps the version with the greatest
    request time via ``max_by``; no per-id group is ever collected, and an id
    with very many versions is spread over tasks by its request times first.
    Columns that are not asked for, such as long notes, are never read.
    """
    versions = (cenarios.groupBy("cenario_id", "solicitado_em")
                        .agg(F.count(F.lit(1)).alias("copies"),
                             F.first(F.struct(*columns)).alias("v")))
    latest = (versions.groupBy("cenario_id")
                      .agg(F.max_by("v", "solicitado_em").alias("v"),
                           F.count(F.lit(1)).alias("n_versions"),
                           F.sum("copies").cast("bigint").alias("n_rows")))
    return latest.select(*[F.col(f"v.{c}").alias(c) for c in columns],
                         "n_versions", "n_rows")


def fill_request_defaults(requests: DataFrame, default_rate: float | None) -> DataFrame:
    """Replace missing (null or NaN) inputs with the simulator defaults.

    ``default_rate`` is the prepared table's mean rate.  Out-of-range values
    are kept as given.
    """
    return (requests
            .withColumn("ideb", F.coalesce(nan_to_null("ideb"), F.lit(DEFAULT_IDEB)))
            .withColumn("nivel_socioeconomico",
                        F.coalesce(nan_to_null("nivel_socioeconomico"), F.lit(DEFAULT_NSE)))
            .withColumn("taxa_evasao_historica",
                        F.coalesce(nan_to_null("taxa_evasao_historica"),
                                   F.lit(default_rate).cast("double"))))


def mean_rate(prepared: DataFrame) -> float | None:
    """The prepared table's mean dropout rate (one-row aggregate)."""
    return prepared.agg(F.avg("taxa_evasao_historica")).first()[0]


def scenario_grid(prepared: DataFrame) -> DataFrame:
    """Every control combination over the observed states and networks.

    One pass over the prepared table finds its states, networks and mean
    rate.  Pairs are spread over tasks before each pair's 5,151 control
    combinations are generated, so no single task builds the whole grid.
    """
    observed = prepared.agg(F.avg("taxa_evasao_historica").alias("taxa_evasao_historica"),
                            F.collect_set("sigla_uf").alias("states"), F.collect_set("rede").alias("networks"))
    pairs = (observed.select("taxa_evasao_historica", "networks", F.explode("states").alias("sigla_uf"))
                     .select("taxa_evasao_historica", "sigla_uf", F.explode("networks").alias("rede")))
    n_tasks = max(1, prepared.sparkSession.sparkContext.defaultParallelism)
    grid = (pairs.repartition(n_tasks, "sigla_uf", "rede")
                 .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(IDEB_STEPS))))
                 .withColumn("level", F.explode(F.sequence(F.lit(NSE_MIN), F.lit(NSE_MAX))))
                 .withColumn("nivel_socioeconomico", F.col("level").cast("double"))
                 .withColumn("ideb", F.col("k").cast("double") / F.lit(IDEB_DIVISOR)))
    return grid.select("ideb", "nivel_socioeconomico", "sigla_uf", "rede", "taxa_evasao_historica")


def scoring_latency(cenarios: DataFrame, pontuacoes: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: request versions and the delay until each was first scored, in seconds."""
    version = ["cenario_id", "solicitado_em"]
    arrived = cenarios.groupBy(*version).agg(F.min("recebido_em").alias("arrived"))
    scored = pontuacoes.groupBy(*version).agg(F.min("pontuado_em").alias("scored"))
    delay = (F.unix_micros("scored") - F.unix_micros("arrived")) / 1e6
    hour = F.timestamp_seconds(F.floor(F.unix_micros("arrived") / 3.6e9) * 3600)
    return (arrived.join(scored, version, "left").withColumn("delay", delay)
            .groupBy(hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("delay").isNull()).alias("unscored"),
                 F.avg("delay").alias("mean_s"), F.percentile("delay", F.lit(0.5)).alias("median_s"),
                 F.percentile("delay", F.lit(0.95)).alias("p95_s"), F.max("delay").alias("max_s")))


def unsupported_requests(latest: DataFrame, prepared: DataFrame) -> DataFrame:
    """Current request versions that the simulator's controls don't allow, with what is wrong."""
    def unknown(column: str) -> DataFrame:
        known = prepared.select(F.col(column).alias("_known")).where("_known is not null").distinct()
        asked = latest.select(column).where(F.col(column).isNotNull()).distinct()
        return asked.join(known, asked[column] == known["_known"], "left_anti").withColumn(f"_bad_{column}", F.lit(True))

    def outside(column: str, low: float, high: float) -> F.Column:
        value = F.nanvl(F.col(column), F.lit(None))
        return F.coalesce(~value.between(low, high), F.lit(False))

    flags = {"bad_state": F.coalesce("_bad_sigla_uf", F.lit(False)), "bad_network": F.coalesce("_bad_rede", F.lit(False)),
             "bad_ideb": outside("ideb", 0, 10), "bad_level": outside("nivel_socioeconomico", 30, 80)}
    return (latest.join(unknown("sigla_uf"), "sigla_uf", "left").join(unknown("rede"), "rede", "left")
            .select("cenario_id", "sigla_uf", "rede", F.nanvl("ideb", F.lit(None)).alias("ideb"),
                    F.nanvl("nivel_socioeconomico", F.lit(None)).alias("nivel_socioeconomico"),
                    *[flag.alias(name) for name, flag in flags.items()])
            .where("bad_state or bad_network or bad_ideb or bad_level"))
