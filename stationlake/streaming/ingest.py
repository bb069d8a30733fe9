"""Continuous ingestion of delivery files into Silver with Structured Streaming.

The stream watches the names of files under ``<lake>/landing/YYYY/MM/``. Each batch of new names goes to the
job that loads late files: those already in Silver's ledger are skipped, the others are cleaned with the
same rules as in the batch loads (each row must be dated in its folder's month) and added to their months.

Exactly once, across restarts and whoever loaded a file before: the ledger changes together with Silver, so a
batch that runs again finds its files loaded, or its write half done and finishes it. The work depends on the
batch alone: rows that a month held before are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationlake.model import Lake
from stationlake.plans.jobs import load_new_files
from stationlake.sources.bronze import LISTING_SCHEMA


def start_landing_ingest(
    spark: SparkSession,
    lake: Lake,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting landing files into Silver; ``checkpoint`` keeps the stream's progress.

    With ``available_now`` the query processes every file present and stops; otherwise it keeps
    watching the landing folders. Restarting with the same checkpoint resumes where it stopped.
    """
    # Copies can keep old timestamps; by default files a week older than the newest are passed over.
    reader = spark.readStream.format("binaryFile").schema(LISTING_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    names = reader.load(f"{lake.landing.rstrip('/')}/*/*/").select("path")
    silver = lake.silver

    def load(batch: DataFrame, batch_id: int) -> None:
        load_new_files(batch.sparkSession, batch, silver, "stream")

    writer = names.writeStream.foreachBatch(load).option("checkpointLocation", f"{checkpoint}/stream")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
