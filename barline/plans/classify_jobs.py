"""Jobs over the labelled feature table: class balance, splits, scoring, imputation, resampling.

The scoring jobs use a fixed stand-in predictor (the lag-1 return bucketed at the class edges)
so that the report tables can be checked exactly; a trained model's predictions go through the
same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import classify, impute, mice, resample, synthetic
from barline.sources.tables import LABELLED_FEATURES, read_table

LABEL = "target_class"
OUTPUT_COLUMNS = ["row_id", *LABELLED_FEATURES, LABEL]


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labelled_days")


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of each class and how many times larger the neutral class is."""
    return classify.class_distribution(_labelled(spark, root), LABEL)


CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT target_class, count(*) AS count FROM labelled_days GROUP BY target_class)
SELECT target_class, count, 100.0 * count / sum(count) OVER () AS pct,
       max(CASE WHEN target_class = 2 THEN count END) OVER () / count AS neutral_ratio
FROM c
"""


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights ``n / (K * count)``."""
    return classify.class_weights(_labelled(spark, root), LABEL)


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT target_class, count(*) AS count FROM labelled_days GROUP BY target_class)
SELECT target_class, count, sum(count) OVER () / (count(*) OVER () * count) AS weight FROM c
"""


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 train/test split keeping every class's share."""
    return classify.stratified_split(_labelled(spark, root), test_size=0.2, seed=42)


def stratified_kfold(spark: SparkSession, root: str) -> DataFrame:
    """Seeded assignment to five folds keeping every class's share."""
    return classify.stratified_kfold(_labelled(spark, root), k=5, seed=42)


def _stand_in_counts(spark: SparkSession, root: str) -> DataFrame:
    df = _labelled(spark, root)
    scored = df.select(LABEL, classify.stand_in_prediction(df).alias("predicted"))
    return classify.confusion_counts(scored, LABEL, "predicted")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True against predicted class for the stand-in predictor, raw and row-normalised."""
    return classify.confusion_matrix(_stand_in_counts(spark, root))


_STAND_IN_CTE = """
WITH p AS (
  SELECT target_class AS true_class,
         CASE WHEN ret_lag1 < -0.0165 THEN 0 WHEN ret_lag1 < -0.0055 THEN 1
              WHEN ret_lag1 <= 0.0055 THEN 2 WHEN ret_lag1 <= 0.0165 THEN 3 ELSE 4 END
           AS predicted_class
  FROM labelled_days WHERE ret_lag1 IS NOT NULL AND NOT isnan(ret_lag1)),
g AS (SELECT t.x AS true_class, q.x AS predicted_class
      FROM range(5) t(x), range(5) q(x)),
m AS (
  SELECT g.true_class::INT AS true_class, g.predicted_class::INT AS predicted_class,
         count(p.true_class) AS count
  FROM g LEFT JOIN p ON p.true_class = g.true_class AND p.predicted_class = g.predicted_class
  GROUP BY ALL)"""

CONFUSION_MATRIX_SQL = _STAND_IN_CTE + """
SELECT true_class, predicted_class, count,
       count / nullif(sum(count) OVER (PARTITION BY true_class), 0) AS normalized
FROM m
"""


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per class plus accuracy and averages."""
    return classify.classification_report(_stand_in_counts(spark, root))


CLASSIFICATION_REPORT_SQL = _STAND_IN_CTE + """
, per AS (
  SELECT c.x AS c,
         (SELECT sum(count) FROM m WHERE true_class = c.x AND predicted_class = c.x) AS tp,
         (SELECT sum(count) FROM m WHERE true_class = c.x) AS support,
         (SELECT sum(count) FROM m WHERE predicted_class = c.x) AS pred_n
  FROM range(5) c(x)),
s AS (
  SELECT c, tp, support,
         coalesce(tp / nullif(pred_n, 0), 0.0) AS precision,
         coalesce(tp / nullif(support, 0), 0.0) AS recall FROM per),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1
      FROM s)
SELECT c::VARCHAR AS label, precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support)::BIGINT FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM f
UNION ALL
SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
       coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0),
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), sum(support)::BIGINT FROM f
"""


def top_correlated_features(spark: SparkSession, root: str) -> DataFrame:
    """The 20 features most correlated with the class label in absolute value."""
    corr = classify.feature_label_correlation(_labelled(spark, root), LABELLED_FEATURES, LABEL)
    return classify.top_correlated_features(corr, k=20)


def _corr_sql(c: str) -> str:
    x = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
    y = f"CASE WHEN {x} IS NOT NULL THEN target_class::DOUBLE END"
    return (f"SELECT '{c}' AS feature, CASE WHEN count({x}) >= 2 AND stddev_pop({x}) > 0 "
            f"AND stddev_pop({y}) > 0 THEN corr({x}, {y}) END AS corr FROM labelled_days")


TOP_CORRELATED_FEATURES_SQL = (
    "WITH c AS (" + "\nUNION ALL\n".join(_corr_sql(c) for c in LABELLED_FEATURES) + """),
r AS (SELECT feature, corr, abs(corr) AS abs_corr,
             row_number() OVER (ORDER BY abs(corr) DESC, feature ASC)::INT AS rank
      FROM c WHERE corr IS NOT NULL)
SELECT rank, feature, corr, abs_corr FROM r WHERE rank <= 20
""")


def inject_mcar(spark: SparkSession, root: str) -> DataFrame:
    """A masked twin: 5 % of eight feature columns blanked at seeded random rows."""
    df = _labelled(spark, root).select(*OUTPUT_COLUMNS)
    return impute.inject_mcar(df, impute.MCAR_COLUMNS, rate=0.05, seed=42)


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Missing features filled with the column mean over all rows."""
    df = _labelled(spark, root).select(*OUTPUT_COLUMNS)
    return impute.impute_mean(df, LABELLED_FEATURES)


def _fill_sql(stat: str) -> str:
    def clean(c: str) -> str:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
    stats = ", ".join(f"{stat}({clean(c)}) AS {c}" for c in LABELLED_FEATURES)
    fills = ", ".join(f"coalesce({clean(f'd.{c}')}, s.{c}) AS {c}" for c in LABELLED_FEATURES)
    return (f"WITH s AS (SELECT {stats} FROM labelled_days)\n"
            f"SELECT d.row_id, {fills}, d.target_class FROM labelled_days d, s")


IMPUTE_MEAN_SQL = _fill_sql("avg")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing features filled with the exact column median over all rows."""
    df = _labelled(spark, root).select(*OUTPUT_COLUMNS)
    return impute.impute_median(df, LABELLED_FEATURES)


IMPUTE_MEDIAN_SQL = _fill_sql("median")


def random_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Every row once plus seeded copies until all classes match the largest."""
    return resample.random_oversample(_labelled(spark, root).select("row_id", LABEL), seed=42)


def random_undersample(spark: SparkSession, root: str) -> DataFrame:
    """A seeded subset of each class as large as the smallest class."""
    return resample.random_undersample(_labelled(spark, root).select("row_id", LABEL), seed=42)


def _complete(spark: SparkSession, root: str) -> DataFrame:
    return synthetic.complete_rows(_labelled(spark, root), LABELLED_FEATURES, LABEL)


def smote(spark: SparkSession, root: str) -> DataFrame:
    """SMOTE over the complete feature rows: every class grown to the largest."""
    return synthetic.smote(_complete(spark, root), k=5, seed=42)


def adasyn(spark: SparkSession, root: str) -> DataFrame:
    """ADASYN over the complete feature rows: harder rows get more synthetic neighbours."""
    return synthetic.adasyn(_complete(spark, root), k=5, seed=42)


def smote_enn(spark: SparkSession, root: str) -> DataFrame:
    """SMOTE followed by edited-nearest-neighbour cleaning (three neighbours)."""
    return synthetic.smote_enn(_complete(spark, root), k=5, enn_k=3, seed=42)


def impute_knn(spark: SparkSession, root: str) -> DataFrame:
    """Missing features filled from the five nearest rows that have them (all rows donate)."""
    df = _labelled(spark, root).select(*OUTPUT_COLUMNS)
    return impute.impute_knn(df, LABELLED_FEATURES, k=5)


def impute_mice(spark: SparkSession, root: str) -> DataFrame:
    """Chained-equation (Bayesian ridge) imputation fitted on the stratified training rows, up to
    ten rounds; every row is filled."""
    df = _labelled(spark, root).select(*OUTPUT_COLUMNS)
    train = stratified_split(spark, root).where("split = 'train'").select("row_id")
    return mice.impute_mice(df, LABELLED_FEATURES, train_ids=train, max_iter=10, tol=1e-3)
