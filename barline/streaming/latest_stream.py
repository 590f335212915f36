"""A checkpointed stream that keeps the newest version of every bar.

The stream groups deliveries by ``bar_id`` and keeps ``max_by(row, (revision, received_at))``
in Spark's state store (RocksDB where configured), emitting changed bars in update mode. No
watermark is set: corrections arrive weeks after the trade date and bad dates (1970, 2099)
would move an event-time watermark arbitrarily, so nothing is ever dropped as late. State is
one row per bar.

Each micro-batch's changes are written to ``changes/batch_id=N``; a replayed batch (after a
restart from the checkpoint) overwrites its own folder with the same rows, so the change log
has no duplicates and loses nothing. The current table is the newest change per bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators.bars import latest_versions
from barline.sources.tables import BARS_SCHEMA

STREAM_COLUMNS = ["bar_id", "instrument_id", "trade_date", "close", "revision", "received_at"]
# Deliveries in one batch. Each batch opens, updates and stores the whole state, which costs seconds
# however few rows it brings, so many small files go into one.
BATCH_BYTES = 2 ** 30


def _write_changes(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(f"{target}/changes/batch_id={batch_id}"))

    return write


def start_latest_bar_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                            files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over the Parquet delivery files matched by ``source``.

    A batch takes up to ``BATCH_BYTES`` of files, or ``files_per_trigger`` files where given. With
    ``available_now`` the query processes everything present and then stops.
    """
    limit = (("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None
             else ("maxFilesPerTrigger", files_per_trigger))
    stream = spark.readStream.schema(BARS_SCHEMA).option(*limit).parquet(source)
    rest = [c for c in STREAM_COLUMNS if c != "bar_id"]
    newest = stream.groupBy("bar_id").agg(
        F.max_by(F.struct(*rest), F.struct("revision", "received_at")).alias("v"))
    flat = newest.select("bar_id", *[F.col(f"v.{c}").alias(c) for c in rest])
    writer = (flat.writeStream.outputMode("update").foreachBatch(_write_changes(target))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of every bar seen so far, from the change log."""
    changes = spark.read.parquet(f"{target}/changes").select(*STREAM_COLUMNS)
    return latest_versions(changes, colocate=False).select(*STREAM_COLUMNS)
