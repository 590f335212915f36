import math

import pandas as pd
import pytest
from barline.plans import classify_jobs as cj
from conftest import check_against_sql, data_dir, duck

CASES = [
    (cj.class_distribution, cj.CLASS_DISTRIBUTION_SQL, ["target_class"]),
    (cj.class_weights, cj.CLASS_WEIGHTS_SQL, ["target_class"]),
    (cj.confusion_matrix, cj.CONFUSION_MATRIX_SQL, ["true_class", "predicted_class"]),
    (cj.classification_report, cj.CLASSIFICATION_REPORT_SQL, ["label"]),
    (cj.top_correlated_features, cj.TOP_CORRELATED_FEATURES_SQL, ["rank"]),
    (cj.impute_mean, cj.IMPUTE_MEAN_SQL, ["row_id"]),
    (cj.impute_median, cj.IMPUTE_MEDIAN_SQL, ["row_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, keys):
    check_against_sql(spark, job, sql, data_dir(folder), keys, rtol=1e-9, atol=1e-12)


def _labels(folder):
    return duck(data_dir(folder)).execute("SELECT row_id, target_class FROM labelled_days").df()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stratified_split_quotas(spark, folder):
    truth = _labels(folder)
    got = cj.stratified_split(spark, data_dir(folder)).toPandas()
    assert sorted(got["row_id"]) == sorted(truth["row_id"])
    n = len(truth)
    test = got[got["split"] == "test"]
    assert len(test) == math.ceil(n / 5)
    for cls, grp in got.groupby("target_class"):
        k = (grp["split"] == "test").sum()
        assert math.floor(len(grp) / 5) <= k <= math.ceil(len(grp) / 5)
    again = cj.stratified_split(spark, data_dir(folder)).toPandas()
    assert sorted(again[again["split"] == "test"]["row_id"]) == sorted(test["row_id"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stratified_kfold_balanced(spark, folder):
    got = cj.stratified_kfold(spark, data_dir(folder)).toPandas()
    assert sorted(got["row_id"]) == sorted(_labels(folder)["row_id"])
    assert set(got["fold"]) <= set(range(5))
    for _, grp in got.groupby("target_class"):
        sizes = grp["fold"].value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_random_oversample_balances(spark, folder):
    truth = _labels(folder)
    got = cj.random_oversample(spark, data_dir(folder)).toPandas()
    largest = truth["target_class"].value_counts().max()
    assert (got.groupby("target_class").size() == largest).all()
    originals = got[~got["is_copy"]]
    assert sorted(originals["source_row_id"]) == sorted(truth["row_id"])
    copies = got[got["is_copy"]].merge(truth, left_on="source_row_id", right_on="row_id",
                                       suffixes=("", "_src"))
    assert (copies["target_class"] == copies["target_class_src"]).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_random_undersample_balances(spark, folder):
    truth = _labels(folder)
    got = cj.random_undersample(spark, data_dir(folder)).toPandas()
    smallest = truth["target_class"].value_counts().min()
    assert (got.groupby("target_class").size() == smallest).all()
    assert got["row_id"].is_unique
    assert set(got["row_id"]) <= set(truth["row_id"])
