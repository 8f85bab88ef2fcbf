"""Streams over the what-if request log.

``stream_score_scenarios`` scores each arriving request version with a model
and default rate fixed when the job starts, and upserts it by request id into
the results table. The version with the latest request time stays, so a late
arrival of an older version never replaces a newer one and copies change
nothing.

``stream_scenario_volume`` counts request versions per UTC hour of request
time.  A version is late when its first copy arrived more than the allowed
lateness after it was requested.  Versions are kept with their first arrival,
and the figures of a day are counted again when a batch brings versions of it.

Both tables are divided into buckets (see ``streaming.keyed``): requests by
ranges of ids, versions by day. A batch reads and writes only the buckets it
touches, and a batch replayed after a stop adds nothing twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolrisk.operators.scenarios import fill_request_defaults
from schoolrisk.plans.scoring import score_requests
from schoolrisk.schemas import CENARIOS
from schoolrisk.streaming.common import file_stream, run_available, stream_folder
from schoolrisk.streaming.keyed import read_buckets, read_keyed, upsert

ALLOWED_LATENESS = "2 hours"
#: Request ids that share a bucket of the results table; new requests have new ids, so most batches touch few.
BUCKET_IDS = 1_000_000

SCORED_SCHEMA = T.StructType([
    T.StructField("cenario_id", T.LongType()), T.StructField("solicitado_em", T.TimestampType()),
    T.StructField("ideb", T.DoubleType()), T.StructField("nivel_socioeconomico", T.DoubleType()),
    T.StructField("taxa_evasao_historica", T.DoubleType()), T.StructField("sigla_uf", T.StringType()),
    T.StructField("rede", T.StringType()), T.StructField("prediction", T.IntegerType()),
    T.StructField("probability", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("band", T.StringType()), T.StructField("alert", T.BooleanType()),
])
VERSION_SCHEMA = T.StructType([
    T.StructField("cenario_id", T.LongType()), T.StructField("solicitado_em", T.TimestampType()),
    T.StructField("recebido_em", T.TimestampType()),
])


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("requests", T.LongType()),
    T.StructField("distinct_ids", T.LongType()), T.StructField("late", T.LongType()),
])


def newest_versions(rows: DataFrame) -> DataFrame:
    """Per request id the row requested last, columns unchanged."""
    return (rows.groupBy("cenario_id").agg(F.max_by(F.struct(*rows.columns), "solicitado_em").alias("v"))
                .select("v.*"))


class ScoreBatch:
    """Per-batch step: newest version per id within the batch, scored and upserted."""

    def __init__(self, model: PipelineModel, default_rate: float | None, root: str, bucket_ids: int = BUCKET_IDS):
        self.model = model
        self.default_rate = default_rate
        self.root = root
        self.bucket_ids = bucket_ids

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        scored = score_requests(self.model, fill_request_defaults(newest_versions(batch), self.default_rate))
        scored = scored.select(SCORED_SCHEMA.fieldNames()).persist()
        upsert(scored, f"{self.root}/results", batch_id, F.floor(F.col("cenario_id") / self.bucket_ids), newest_versions)
        scored.unpersist()


def stream_score_scenarios(spark: SparkSession, source: str, model: PipelineModel,
                           default_rate: float | None, root: str | None = None,
                           max_files_per_trigger: int | None = None, model_path: str = "",
                           bucket_ids: int = BUCKET_IDS) -> DataFrame:
    """Run (or resume) scoring over ``source`` and return the results table.

    A model from another ``model_path`` starts afresh, so that a retrained
    model scores earlier requests too.
    """
    root = root or stream_folder(spark, "score_scenarios", source, model_path)
    requests = file_stream(spark, source, CENARIOS, max_files_per_trigger)
    run_available(requests.writeStream.foreachBatch(ScoreBatch(model, default_rate, root, bucket_ids)),
                  f"{root}/checkpoint")
    return read_keyed(spark, f"{root}/results", SCORED_SCHEMA)


def first_arrivals(versions: DataFrame) -> DataFrame:
    """One row per request version, with the arrival of its first copy."""
    return (versions.groupBy("cenario_id", "solicitado_em").agg(F.min("recebido_em").alias("recebido_em")))


class CountBatch:
    """Per-batch step: add the batch's versions to their days and count those days again."""

    def __init__(self, root: str, lateness: str = ALLOWED_LATENESS):
        self.root = root
        self.lateness = lateness

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.floor(F.unix_timestamp("solicitado_em") / 86400)
        days = upsert(batch, f"{self.root}/versions", batch_id, day, first_arrivals)
        hourly = hourly_volume(read_buckets(spark, VERSION_SCHEMA, list(days.values())), self.lateness)
        # all hours of these days are counted again, so they replace the earlier figures
        upsert(hourly, f"{self.root}/hourly", batch_id, F.floor(F.unix_timestamp("window_start") / 86400))


def stream_scenario_volume(spark: SparkSession, source: str, root: str | None = None,
                           lateness: str = ALLOWED_LATENESS,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the hourly request count and return one row per hour."""
    root = root or stream_folder(spark, "scenario_volume", source)
    requests = file_stream(spark, source, CENARIOS, max_files_per_trigger)
    versions = requests.select("cenario_id", "solicitado_em", "recebido_em")
    run_available(versions.writeStream.foreachBatch(CountBatch(root, lateness)), f"{root}/checkpoint")
    return read_keyed(spark, f"{root}/hourly", HOURLY_SCHEMA)


def hourly_volume(arrivals: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Per UTC hour of request time: on-time versions, their distinct ids, late versions.

    Arrivals are folded to one row per version with its first arrival, so
    copies count once however far apart they arrive.
    """
    versions = (arrivals.groupBy("cenario_id", "solicitado_em")
                        .agg(F.min("recebido_em").alias("first_arrival"))
                        .withColumn("late", F.col("first_arrival") > F.col("solicitado_em")
                                    + F.expr(f"INTERVAL {lateness}")))
    on_time = ~F.col("late")
    # UTC hour from epoch seconds, whatever the session time zone
    hour = F.timestamp_seconds(F.floor(F.unix_timestamp("solicitado_em") / 3600) * 3600)
    return (versions.groupBy(hour.alias("window_start"))
                    .agg(F.count_if(on_time).alias("requests"),
                         F.count_distinct(F.when(on_time, F.col("cenario_id"))).alias("distinct_ids"),
                         F.count_if(F.col("late")).alias("late")))
