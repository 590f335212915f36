import os

from pyspark.ml.classification import RandomForestClassificationModel

from barline.plans import forest_jobs
from barline.session import table_path
from conftest import data_dir


def test_grid_search_ranks_every_setting_and_saves_the_best(spark, monkeypatch):
    tables = data_dir("sf0.001")
    grid = [(trees, depth, weight) for trees in (4, 8) for depth in (None, 25)
            for weight in ("none", "balanced")]
    monkeypatch.setattr(forest_jobs, "GRID", grid)
    got = forest_jobs.tuned_classifier(spark, tables).toPandas()
    depths = [None if x != x else int(x) for x in got["max_depth"]]
    assert list(zip(got["n_trees"], depths, got["class_weight"])) == grid
    assert sorted(got["rank"]) == list(range(1, 9))
    best = got.loc[got["rank"] == 1].iloc[0]
    assert best["mean_cv_macro_f1"] == got["mean_cv_macro_f1"].max()
    assert got["test_macro_f1"].nunique() == 1
    name = f"tuned_forest_{forest_jobs._suffix(tables)}"
    model = RandomForestClassificationModel.load(os.path.join(table_path(spark, name), "part_0"))
    assert model.getNumTrees == best["n_trees"] // 4
