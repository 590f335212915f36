"""Merge bar deliveries into a target table batch by batch, restartable after a stop.

A batch is the deliveries of one calendar day of ``received_at``. Merging keeps, per
``bar_id``, the version with the highest ``(revision, received_at)``; that rule is associative
and idempotent, so batches may be merged one at a time or several in one commit
(``days_per_commit``), and a batch applied twice changes nothing.

Layout under ``target``:

* ``data/<name>/commit=<n>/`` - folders of merged rows. A folder is written once and never changed.
* ``commits/`` - one record per commit: its last day and the folders that make up the table.

A commit writes a folder of its own rows only, so a day costs as much as its deliveries. One pass
over the deliveries writes the folders of up to ``COMMITS_PER_PASS`` commits, as any pass has to look
at all of them. Readers take the newest version over all folders of the last record. Once the table
has ``MERGE_FOLDERS`` folders, the first commit of the next pass merges them into one. A run that stops
before its records leaves folders that no record names, and the next run starts from the record before.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


TARGET_COLUMNS = ["bar_id", "instrument_id", "trade_date", "open", "high", "low", "close",
                  "volume", "revision", "received_at"]
# Folders that make up the table before a commit merges them.
MERGE_FOLDERS = 16
# Commits that one pass writes. A task sorts its rows of the whole pass, so a longer pass needs more memory.
COMMITS_PER_PASS = 8


def _last_commit(spark: SparkSession, target: str) -> tuple[dt.date | None, list[str]]:
    """The last committed day and the folders of the table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/commits")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None, []
    records = spark.read.schema("last_batch date, folders array<string>").json(f"{target}/commits")
    last = records.orderBy(F.desc("last_batch")).first()
    return (last["last_batch"], last["folders"]) if last else (None, [])


def last_committed(spark: SparkSession, target: str) -> dt.date | None:
    """The newest committed batch day, or None when nothing is committed yet."""
    return _last_commit(spark, target)[0]


def _commit(spark: SparkSession, target: str, commits: list[tuple[dt.date, list[str]]]) -> None:
    """Add a record for each commit: its last day, and the folders of the table from then on."""
    records = spark.createDataFrame(commits, "last_batch date, folders array<string>")
    records.coalesce(1).write.mode("append").json(f"{target}/commits")


def _newest(bars: DataFrame, *within: str) -> DataFrame:
    """One row per ``bar_id``, also where a correction names another instrument or date.

    With ``within``, one for each value of those columns.
    """
    rest = [c for c in TARGET_COLUMNS if c != "bar_id"]
    newest = F.max_by(F.struct(*rest), F.struct("revision", "received_at")).alias("v")
    return bars.groupBy(*within, "bar_id").agg(newest).select(*within, "bar_id", "v.*")


def _read(spark: SparkSession, target: str, folders: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{target}/data/{x}" for x in folders]).select(*TARGET_COLUMNS)


def upsert_bar_batches(spark: SparkSession, bars: DataFrame, target: str,
                       days_per_commit: int = 366, stop_after_commits: int | None = None
                       ) -> DataFrame:
    """Apply every daily batch after the last committed one, in day order; return the target.

    ``stop_after_commits`` stops early (to exercise a restart); a later call resumes from the
    last record without loss or double application. Deliveries without ``received_at`` belong to
    the first batch.
    """
    bars = bars.select(*TARGET_COLUMNS)
    done, folders = _last_commit(spark, target)
    if done is not None:
        # A bound on the column itself, so that the scan can skip row groups.
        bars = bars.where(F.col("received_at") >= F.lit(done + dt.timedelta(days=1)).cast("timestamp"))
    found = bars.select(F.to_date("received_at").alias("day")).where("day is not null").distinct()
    days = sorted(r["day"] for r in found.collect())
    lasts = [days[min(at + days_per_commit, len(days)) - 1]
             for at in range(0, len(days), days_per_commit)][:stop_after_commits]
    for at in range(0, len(lasts), COMMITS_PER_PASS):
        ends = lasts[at:at + COMMITS_PER_PASS]
        wanted = F.col("received_at") < F.lit(ends[-1] + dt.timedelta(days=1)).cast("timestamp")
        if at:
            wanted &= F.col("received_at") >= F.lit(lasts[at - 1] + dt.timedelta(days=1)).cast("timestamp")
        elif done is None:
            wanted |= F.col("received_at").isNull()
        # The commit of a delivery: how many commits of this pass end before its day.
        earlier = F.array(*[F.lit(day) for day in ends[:-1]]).cast("array<date>")
        number = F.size(F.filter(earlier, lambda day: day < F.to_date("received_at")))
        rows = bars.where(wanted).withColumn("commit", number)
        if len(folders) >= MERGE_FOLDERS:
            rows = rows.unionByName(_read(spark, target, folders).withColumn("commit", F.lit(0)))
            folders = []
        name = uuid.uuid4().hex
        _newest(rows, "commit").write.partitionBy("commit").parquet(f"{target}/data/{name}")
        written = [f"{name}/commit={n}" for n in range(len(ends))]
        _commit(spark, target, [(day, folders + written[:n + 1]) for n, day in enumerate(ends)])
        folders = folders + written
    return read_target(spark, target)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The table as of the last commit; empty before the first."""
    folders = _last_commit(spark, target)[1]
    if not folders:
        return spark.createDataFrame(
            [], "bar_id long, instrument_id long, trade_date date, open double, high double, "
                "low double, close double, volume double, revision int, received_at timestamp")
    return _newest(_read(spark, target, folders)).select(*TARGET_COLUMNS)
