"""Running aggregates over streams of Silver or raw rows.

Both keep their running state in Spark's state store, checkpointed so that a restart resumes
from the last committed micro-batch. Nothing is dropped for lateness: there is no watermark,
and the state is bounded by the number of keys (station-months, or the six drop reasons), not
by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.rules import Scope
from stationlake.model import DROP_REASONS, KEPT, PRECIPITATION_ELEMENTS
from stationlake.operators.clean import rows_by_reason
from stationlake.operators.gold import monthly_precipitation
from stationlake.sources.storage import names_in, path_exists

STATION_MONTH_KEYS = ("year", "month", "element", "station_id", "country_code")
TOTALS_SCHEMA = "year int, month int, element string, station_id string, country_code string, n bigint, total bigint, batch_id bigint"


#: Batches of totals that are folded into one snapshot.
SNAPSHOT_BATCHES = 20


def _latest(totals: DataFrame) -> DataFrame:
    """The newest running total of each key."""
    newest = F.max_by(F.struct("n", "total", "batch_id"), "batch_id").alias("newest")
    return totals.groupBy(*STATION_MONTH_KEYS).agg(newest).select(*STATION_MONTH_KEYS, "newest.*")


class _TotalsLog:
    """Keeps running totals: each micro-batch's updated keys, and from time to time a snapshot of all.

    Batch N is written under ``totals/group=G``, where G numbers the groups of ``SNAPSHOT_BATCHES``. The last batch
    of a group folds it and the snapshot before into ``snapshots/G+1``. Readers take the newest snapshot and the
    batches after it, so their work doesn't grow with the stream's age. A batch that runs again rewrites the same.
    """

    def __init__(self, state: str):
        self.state = state

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        group = batch_id // SNAPSHOT_BATCHES
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{self.state}/totals/group={group}/{batch_id}")
        if (batch_id + 1) % SNAPSHOT_BATCHES == 0:
            _latest(self.read(batch.sparkSession, group)).write.mode("overwrite").parquet(f"{self.state}/snapshots/{group + 1}")

    def read(self, spark: SparkSession, group: int) -> DataFrame:
        """The totals in the snapshot that a group starts from, and in its batches so far."""
        places = [f"{self.state}/snapshots/{group}", f"{self.state}/totals/group={group}"]
        found = [place for place in places if path_exists(spark, place)]
        return spark.read.option("recursiveFileLookup", "true").schema(TOTALS_SCHEMA).parquet(*found)

    def newest(self, spark: SparkSession) -> DataFrame:
        done = [int(name) for name in names_in(spark, f"{self.state}/snapshots") if path_exists(spark, f"{self.state}/snapshots/{name}/_SUCCESS")]
        return self.read(spark, max(done, default=0))


def start_monthly_precipitation(
    source: DataFrame, state: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-station monthly PRCP and SNOW totals current as Silver rows stream in.

    The stateful aggregate runs at station-month grain in update mode: each micro-batch emits
    the new running totals of the keys it changed, which are logged by batch. The Gold table is
    then a small aggregation over the latest totals (see ``current_monthly_precipitation``).
    """
    totals = (
        source.where(F.col("element").isin(*PRECIPITATION_ELEMENTS))
        .groupBy(*STATION_MONTH_KEYS)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("long")).alias("total"))
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_TotalsLog(state))
        .option("checkpointLocation", f"{state}/stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_monthly_precipitation(spark: SparkSession, state: str) -> DataFrame:
    """The monthly precipitation table from the latest running totals of every station-month."""
    return monthly_precipitation(_latest(_TotalsLog(state).newest(spark))).orderBy("year", "month", "element")


def start_drop_reason_counts(source: DataFrame, scope: Scope, state: str, available_now: bool = True) -> StreamingQuery:
    """Running counts of why incoming raw rows are dropped, rewritten as a six-row table each batch."""
    counts = rows_by_reason(source, scope)
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{state}/counts"))
        .option("checkpointLocation", f"{state}/stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_drop_reason_counts(spark: SparkSession, state: str) -> DataFrame:
    """The latest running counts, with every reason listed and 0 for reasons not yet seen."""
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate((*DROP_REASONS, KEPT))], "reason string, ord int")
    counts = spark.read.schema("reason string, rows bigint").parquet(f"{state}/counts")
    return (
        F.broadcast(reasons)
        .join(counts, "reason", "left")
        .select("reason", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "ord")
        .orderBy("ord")
        .drop("ord")
    )
