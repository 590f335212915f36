import pandas as pd
import pytest
from pyspark.sql import functions as F
from barline.plans import forest_jobs as fj
from conftest import data_dir


@pytest.fixture(scope="module")
def split(spark):
    return fj.prepared_split(spark, data_dir("sf0.01"))


def test_leaderboard_ties_and_lift(spark):
    rows = [("none", 0.2), ("class_weights", 0.25), ("random_oversample", 0.25),
            ("random_undersample", 0.1), ("smote", 0.1)]
    df = spark.createDataFrame(rows, "strategy string, macro_f1 double")
    got = fj.leaderboard(df).collect()[0]
    assert (got.best, got.worst) == ("class_weights", "random_undersample")
    assert got.lift_pct == pytest.approx(25.0)
