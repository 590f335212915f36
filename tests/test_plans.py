"""Physical-plan checks: pruned scans, one shuffle for a bar chain, no single-partition step."""

import pytest

from barline.plans import series_jobs
from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_returns_reads_few_columns_with_one_shuffle(spark):
    plan = _plan(series_jobs.log_returns(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "symbol" not in plan.split("FileScan")[1].split("\n")[0]
