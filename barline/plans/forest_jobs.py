"""Classifier jobs: the forest, imbalance strategies, tuning and the leaderboard.

All start from the same seeded stratified 80/20 split of the labelled days, with missing
features filled by means fitted on the training rows. Training rows are checkpointed into the
shared checkpoint folder once and reused by every fit, so a lost executor never forces the
split and imputation to be recomputed mid-search.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import classify, explain, forest, impute, mice, resample, synthetic
from barline.session import checkpoint_root, table_path
from barline.sources.tables import LABELLED_FEATURES, read_table

LABEL = "target_class"
SEED = 42
STRATEGIES = ["none", "class_weights", "random_oversample", "random_undersample", "smote",
              "adasyn", "smote_enn"]


def _suffix(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def prepared_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) with a ``features`` array, mean-imputed from the training rows."""
    df = read_table(spark, root, "labelled_days").select("row_id", *LABELLED_FEATURES, LABEL)
    split = classify.stratified_split(df, test_size=0.2, seed=SEED)
    train_ids = split.where(F.col("split") == "train").select("row_id")
    filled = impute.impute_mean(df, LABELLED_FEATURES, train_ids=train_ids)
    rows = forest.with_feature_array(filled, LABELLED_FEATURES).select("row_id", LABEL, "features")
    rows = rows.join(split.select("row_id", "split"), "row_id")
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)
    return rows.where(F.col("split") == "train").drop("split"), \
        rows.where(F.col("split") == "test").drop("split")


def strategy_rows(train: DataFrame, strategy: str, seed: int = SEED) -> tuple[DataFrame, str | None]:
    """Training rows after one imbalance strategy, and the weight column if any."""
    if strategy == "none":
        return train, None
    if strategy == "class_weights":
        return forest.balanced_weights(train), "weight"
    if strategy == "random_oversample":
        picks = resample.random_oversample(train.select("row_id", LABEL), seed=seed)
        return picks.join(train.select(F.col("row_id").alias("source_row_id"), "features"),
                          "source_row_id").select(LABEL, "features"), None
    if strategy == "random_undersample":
        return resample.random_undersample(train, seed=seed), None
    if strategy == "smote":
        return synthetic.smote(train, k=5, seed=seed), None
    if strategy == "adasyn":
        return synthetic.adasyn(train, k=5, seed=seed), None
    if strategy == "smote_enn":
        return synthetic.smote_enn(train, k=5, enn_k=3, seed=seed), None
    raise ValueError(f"unknown strategy {strategy!r}")


def random_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit a 300-tree forest on the training rows, save it, and score the test rows."""
    train, test = prepared_split(spark, root)
    model = forest.fit_forest(train, n_trees=300, seed=SEED)
    path = table_path(spark, f"random_forest_{_suffix(root)}")
    model.save(path)
    return forest.predict(forest.Forest.load(spark, path, len(model.parts)), test)


def _score_strategies(spark: SparkSession, root: str, workers: int = 3) -> list[dict]:
    """Fit one forest per strategy; the fits are independent and run as concurrent jobs."""
    train, test = prepared_split(spark, root)

    def score(name: str) -> dict:
        rows, weight = strategy_rows(train, name)
        model = forest.fit_forest(rows, n_trees=300, seed=SEED, weight_col=weight)
        scores = forest.f1_scores(forest.predict(model, test))
        return {"strategy": name, **{k: round(v, 4) for k, v in scores.items()}}

    with ThreadPoolExecutor(max_workers=forest.fit_slots(spark, workers)) as pool:
        return list(pool.map(score, STRATEGIES))


def strategy_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Macro and per-class F1 of seven imbalance strategies with the same 300-tree forest."""
    rows = _score_strategies(spark, root)
    best = max(range(len(rows)), key=lambda i: (rows[i]["macro_f1"], -i))
    cols = ["strategy", "macro_f1"] + [f"f1_class_{c}" for c in range(5)]
    data = [tuple(r[c] for c in cols) + (i == best,) for i, r in enumerate(rows)]
    schema = ("strategy string, macro_f1 double, f1_class_0 double, f1_class_1 double, "
              "f1_class_2 double, f1_class_3 double, f1_class_4 double, is_best boolean")
    return spark.createDataFrame(data, schema)


def leaderboard(comparison: DataFrame, baseline: str = "none", name_col: str = "strategy",
                order: list[str] | None = None) -> DataFrame:
    """Best and worst by macro F1 (ties to the earlier entry) and lift over the baseline."""
    order = order or STRATEGIES
    pos = F.element_at(F.create_map(*[x for i, s in enumerate(order)
                                      for x in (F.lit(s), F.lit(i))]), F.col(name_col))
    ranked = comparison.withColumn("_pos", pos)
    agg = ranked.agg(
        F.max_by(name_col, F.struct(F.col("macro_f1"), -F.col("_pos"))).alias("best"),
        F.max("macro_f1").alias("best_macro_f1"),
        F.min_by(name_col, F.struct(F.col("macro_f1"), F.col("_pos"))).alias("worst"),
        F.min("macro_f1").alias("worst_macro_f1"),
        F.max(F.when(F.col(name_col) == baseline, F.col("macro_f1"))).alias("_base"))
    lift = F.when(F.col("_base") != 0, 100 * (F.col("best_macro_f1") / F.col("_base") - 1))
    return agg.select("best", "best_macro_f1", "worst", "worst_macro_f1", lift.alias("lift_pct"))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst imbalance strategy and the best one's lift over no rebalancing."""
    return leaderboard(strategy_comparison(spark, root))


IMPUTERS = ["mean", "median", "knn", "mice"]


def _impute(name: str, df: DataFrame, train_ids: DataFrame) -> DataFrame:
    if name == "mean":
        return impute.impute_mean(df, LABELLED_FEATURES, train_ids=train_ids)
    if name == "median":
        return impute.impute_median(df, LABELLED_FEATURES, train_ids=train_ids)
    if name == "knn":
        return impute.impute_knn(df, LABELLED_FEATURES, k=5, train_ids=train_ids)
    if name == "mice":
        return mice.impute_mice(df, LABELLED_FEATURES, train_ids=train_ids)
    raise ValueError(f"unknown imputer {name!r}")


def imputer_comparison(spark: SparkSession, root: str, workers: int = 2) -> DataFrame:
    """Mask 5 % of eight columns, impute with each method fitted on training rows, and score
    reconstruction error on masked test cells and a balanced 200-tree forest's macro F1."""
    original = read_table(spark, root, "labelled_days").select("row_id", *LABELLED_FEATURES, LABEL)
    masked = impute.inject_mcar(original, impute.MCAR_COLUMNS, rate=0.05, seed=SEED)
    checkpoint_root(spark)
    masked = masked.checkpoint(eager=True)
    split = classify.stratified_split(original, test_size=0.2, seed=SEED).checkpoint(eager=True)
    train_ids = split.where(F.col("split") == "train").select("row_id")
    test_ids = split.where(F.col("split") == "test").select("row_id")
    truth = original.select("row_id", *[F.col(c).alias(f"_t_{c}") for c in impute.MCAR_COLUMNS])
    was_masked = masked.select("row_id", *[F.col(c).isNull().alias(f"_m_{c}")
                                           for c in impute.MCAR_COLUMNS])

    def score(name: str) -> tuple:
        filled = _impute(name, masked, train_ids).checkpoint(eager=True)
        cells = (filled.join(test_ids, "row_id", "left_semi").join(truth, "row_id")
                 .join(was_masked, "row_id"))
        errs = [F.when(F.col(f"_m_{c}") & F.col(f"_t_{c}").isNotNull(),
                       F.abs(F.col(c) - F.col(f"_t_{c}"))) for c in impute.MCAR_COLUMNS]
        long = cells.select(F.explode(F.array(*errs)).alias("e"))
        mae = long.agg(F.avg("e")).first()[0]
        rows = forest.with_feature_array(filled, LABELLED_FEATURES).select("row_id", LABEL, "features")
        train = forest.balanced_weights(rows.join(train_ids, "row_id", "left_semi"))
        model = forest.fit_forest(train, n_trees=200, seed=SEED, weight_col="weight")
        f1 = forest.f1_scores(forest.predict(model, rows.join(test_ids, "row_id", "left_semi")))
        return name, mae, f1["macro_f1"]

    with ThreadPoolExecutor(max_workers=forest.fit_slots(spark, workers)) as pool:
        results = list(pool.map(score, IMPUTERS))
    ranked = sorted(results, key=lambda r: (-r[2], r[1] if r[1] is not None else float("inf")))
    rank = {r[0]: i + 1 for i, r in enumerate(ranked)}
    data = [(n, m, f, rank[n]) for n, m, f in results]
    return spark.createDataFrame(data, "imputer string, mae double, macro_f1 double, rank int")


GRID = [(trees, depth, weight) for trees in (200, 400) for depth in (None, 20)
        for weight in ("none", "balanced")]


def tuned_classifier(spark: SparkSession, root: str, workers: int = 3) -> DataFrame:
    """Five-fold grid search of the forest with SMOTE-ENN inside each training fold, then a
    refit of the best setting on all training rows (saved) and its test macro F1."""
    train, test = prepared_split(spark, root)
    folds = classify.stratified_kfold(train.select("row_id", LABEL), k=5, seed=SEED)
    train_f = train.join(folds.select("row_id", "fold"), "row_id").checkpoint(eager=True)
    resampled = {}
    for f in range(5):
        part = train_f.where(F.col("fold") != f).select("row_id", LABEL, "features")
        resampled[f] = synthetic.smote_enn(part, k=5, enn_k=3, seed=SEED).checkpoint(eager=True)

    def fit(rows: DataFrame, trees: int, depth: int | None, weight: str):
        if weight == "balanced":
            rows = forest.balanced_weights(rows)
        return forest.fit_forest(rows, n_trees=trees, max_depth=depth, seed=SEED,
                                 weight_col="weight" if weight == "balanced" else None)

    most = max(trees for trees, _, _ in GRID)

    depths = sorted({depth or forest.MAX_DEPTH for _, depth, _ in GRID}, reverse=True)

    def cv(task: tuple) -> list[tuple]:
        """Scores of all tree counts and depths for one class weighting and fold.

        The first trees of a forest are a smaller forest, and a forest that stays above a depth
        limit is also the one grown under that limit.
        """
        weight, f = task
        held = train_f.where(F.col("fold") == f).select("row_id", LABEL, "features")
        model, out = None, []
        for depth in depths:
            if model is None or model.depth() >= depth:
                model = fit(resampled[f], most, depth, weight)
                scores = {trees: forest.f1_scores(forest.predict(model.first(trees), held))["macro_f1"]
                          for trees in {g[0] for g in GRID}}
            out += [((trees, depth, weight), score) for trees, score in scores.items()]
        return out

    tasks = [(weight, f) for weight in sorted({g[2] for g in GRID}) for f in range(5)]
    with ThreadPoolExecutor(max_workers=forest.fit_slots(spark, workers)) as pool:
        scores = [x for found in pool.map(cv, tasks) for x in found]
    summary = []
    for i, g in enumerate(GRID):
        vals = [s for key, s in scores if key == (g[0], g[1] or forest.MAX_DEPTH, g[2])]
        mean = sum(vals) / len(vals)
        std = (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5
        summary.append((g, mean, std, i))
    order = sorted(summary, key=lambda r: (-r[1], r[2], r[3]))
    best = order[0][0]
    everything = synthetic.smote_enn(train, k=5, enn_k=3, seed=SEED)
    model = fit(everything, *best)
    model.save(table_path(spark, f"tuned_forest_{_suffix(root)}"))
    test_f1 = forest.f1_scores(forest.predict(model, test))["macro_f1"]
    rank = {r[0]: i + 1 for i, r in enumerate(order)}
    data = [(g[0], g[1], g[2], m, s, rank[g], test_f1) for g, m, s, _ in summary]
    return spark.createDataFrame(data, "n_trees int, max_depth int, class_weight string, "
                                       "mean_cv_macro_f1 double, std_cv_macro_f1 double, "
                                       "rank int, test_macro_f1 double")


def shap_explanation(spark: SparkSession, root: str) -> DataFrame:
    """Tree SHAP per test row, feature and class for a balanced 200-tree forest, with the base
    value and mean-absolute importance ranks (within each class and overall)."""
    train, test = prepared_split(spark, root)
    model = forest.fit_forest(forest.balanced_weights(train), n_trees=200, seed=SEED,
                              weight_col="weight")
    path = table_path(spark, f"shap_forest_{_suffix(root)}")
    model.save(path)
    nodes = [spark.read.parquet(f"{path}/part_{i}/data").toPandas()
             for i in range(len(model.parts))]
    shap, base = explain.tree_shap(test, nodes, LABELLED_FEATURES)
    checkpoint_root(spark)
    shap = shap.checkpoint(eager=True)
    ranks = explain.importance(shap).select("feature", "class", "class_rank", "overall_rank")
    base_col = F.element_at(F.array(*[F.lit(float(b)) for b in base]), F.col("class") + 1)
    return shap.join(F.broadcast(ranks), ["feature", "class"]).select(
        "row_id", "feature", "class", "shap_value", base_col.alias("base_value"),
        "class_rank", "overall_rank")
