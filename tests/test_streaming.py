import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barline.operators.bars import latest_versions
from barline.sources.tables import BARS_SCHEMA
from barline.streaming import latest_stream, upsert


def _deliveries(spark, rows):
    # Made-up deliveries: (bar_id, close, revision, received day offset, trade day offset).
    base = dt.date(2020, 1, 6)
    data = []
    for bar_id, close, rev, recv, trade in rows:
        data.append((bar_id, bar_id // 100, "SYM", "XTST", base + dt.timedelta(days=trade),
                     close, close, close, close, 100.0, 0.0, rev,
                     dt.datetime.combine(base + dt.timedelta(days=recv), dt.time(18)), "feed"))
    return spark.createDataFrame(data, BARS_SCHEMA)


ROWS = [
    (101, 10.0, 0, 0, 0), (102, 11.0, 0, 1, 1), (101, 10.0, 0, 1, 0),   # exact repeat
    (103, None, 0, 2, 2), (101, 10.5, 1, 5, 0),                           # correction
    (202, 20.0, 0, 30, 1), (103, 12.0, 1, 31, 2), (102, 11.5, 1, 31, 1),
]


def _expected(spark, rows):
    return latest_versions(_deliveries(spark, rows), colocate=False).toPandas()


def _as_sorted(df, cols):
    return df[cols].sort_values("bar_id").reset_index(drop=True)


def test_upsert_resumes_without_loss_or_double_apply(spark):
    target = tempfile.mkdtemp(prefix="upsert-test-")
    bars = _deliveries(spark, ROWS)
    upsert.upsert_bar_batches(spark, bars, target, days_per_commit=1, stop_after_commits=2)
    assert upsert.last_committed(spark, target) == dt.date(2020, 1, 7)
    got = upsert.upsert_bar_batches(spark, bars, target, days_per_commit=1).toPandas()
    cols = upsert.TARGET_COLUMNS
    want = _expected(spark, ROWS)
    pd.testing.assert_frame_equal(_as_sorted(got, cols), _as_sorted(want, cols))
    # Running again with nothing new changes nothing.
    again = upsert.upsert_bar_batches(spark, bars, target).toPandas()
    pd.testing.assert_frame_equal(_as_sorted(again, cols), _as_sorted(want, cols))


def test_upsert_moves_a_bar_whose_trade_date_is_corrected(spark, monkeypatch):
    monkeypatch.setattr(upsert, "MERGE_FOLDERS", 2)
    monkeypatch.setattr(upsert, "COMMITS_PER_PASS", 2)
    rows = [*ROWS, (101, 10.6, 2, 40, 50), (102, 11.5, 2, 41, 70)]
    target = tempfile.mkdtemp(prefix="upsert-test-")
    got = upsert.upsert_bar_batches(spark, _deliveries(spark, rows), target,
                                    days_per_commit=1).toPandas().set_index("bar_id")
    assert sorted(got.index) == [101, 102, 103, 202]
    assert got["trade_date"][101] == dt.date(2020, 1, 6) + dt.timedelta(days=50)
    assert got["trade_date"][102] == dt.date(2020, 1, 6) + dt.timedelta(days=70)


@pytest.mark.parametrize("per_pass,passes", [(8, 1), (4, 2)])
def test_upsert_writes_many_commits_in_one_pass(spark, monkeypatch, per_pass, passes):
    monkeypatch.setattr(upsert, "COMMITS_PER_PASS", per_pass)
    target = tempfile.mkdtemp(prefix="upsert-test-")
    # Made up for the test: a delivery without a time of arrival belongs to the first batch.
    schema = StructType([StructField(f.name, f.dataType) for f in BARS_SCHEMA])
    undated = spark.createDataFrame([{"bar_id": 301, "instrument_id": 3, "revision": 0},
                                     {"bar_id": 102, "instrument_id": 1, "revision": 0}], schema)
    bars = _deliveries(spark, ROWS).unionByName(undated)
    upsert.upsert_bar_batches(spark, bars, target, days_per_commit=1)
    records = spark.read.json(f"{target}/commits").orderBy("last_batch").collect()
    assert len(records) == 6
    assert len({x.split("/")[0] for x in records[-1]["folders"]}) == passes
    # Every record names the table as it was after its day.
    for record in records:
        got = upsert._newest(upsert._read(spark, target, record["folders"])).toPandas()
        until = F.to_date("received_at") <= F.lit(record["last_batch"]).cast("date")
        want = latest_versions(bars.where(until | F.col("received_at").isNull()), colocate=False).toPandas()
        pd.testing.assert_frame_equal(_as_sorted(got, upsert.TARGET_COLUMNS), _as_sorted(want, upsert.TARGET_COLUMNS))


def test_upsert_survives_a_stop_between_data_and_record(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="upsert-test-")
    bars = _deliveries(spark, ROWS)
    upsert.upsert_bar_batches(spark, bars, target, days_per_commit=1, stop_after_commits=2)
    before = upsert.read_target(spark, target).toPandas()

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert.upsert_bar_batches(spark, bars, target, days_per_commit=1)
    cols = upsert.TARGET_COLUMNS
    after = upsert.read_target(spark, target).toPandas()
    pd.testing.assert_frame_equal(_as_sorted(after, cols), _as_sorted(before, cols))
    got = upsert.upsert_bar_batches(spark, bars, target).toPandas()
    pd.testing.assert_frame_equal(_as_sorted(got, cols), _as_sorted(_expected(spark, ROWS), cols))


def test_stream_restart_from_checkpoint(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, target, ckpt = (os.path.join(work, p) for p in ("in", "out", "ckpt"))
    first, second = ROWS[:5], ROWS[5:]
    for i, row in enumerate(first):
        _deliveries(spark, [row]).coalesce(1).write.parquet(f"{source}/part{i}")
    q = latest_stream.start_latest_bar_stream(spark, f"{source}/*", target, ckpt)
    q.awaitTermination()
    mid = latest_stream.read_latest(spark, target).toPandas()
    assert len(mid) == 3
    for i, row in enumerate(second):
        _deliveries(spark, [row]).coalesce(1).write.parquet(f"{source}/part{i + 5}")
    q = latest_stream.start_latest_bar_stream(spark, f"{source}/*", target, ckpt)
    q.awaitTermination()
    got = latest_stream.read_latest(spark, target).toPandas()
    cols = latest_stream.STREAM_COLUMNS
    pd.testing.assert_frame_equal(_as_sorted(got, cols), _as_sorted(_expected(spark, ROWS), cols))
    batches = sorted(os.listdir(os.path.join(target, "changes")))
    assert len(batches) == len(set(batches)) >= 2


def test_small_delivery_files_share_a_batch(spark, tmp_path):
    for i, row in enumerate(ROWS):
        _deliveries(spark, [row]).coalesce(1).write.parquet(f"{tmp_path}/bars/part{i}")
    target = str(tmp_path / "table")
    latest_stream.start_latest_bar_stream(spark, f"{tmp_path}/bars/*", target, str(tmp_path / "ckpt")).awaitTermination()
    assert len([x for x in os.listdir(f"{target}/changes") if x.startswith("batch_id=")]) == 1
    got, cols = latest_stream.read_latest(spark, target).toPandas(), latest_stream.STREAM_COLUMNS
    pd.testing.assert_frame_equal(_as_sorted(got, cols), _as_sorted(_expected(spark, ROWS), cols))
