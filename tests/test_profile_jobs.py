import numpy as np
import pytest

from barline.operators import profile
from barline.plans import profile_jobs as pj
from barline.plans.common import LATEST_BARS_CTE
from conftest import check_against_sql, data_dir, duck

CASES = [
    (pj.change_frequency, pj.CHANGE_FREQUENCY_SQL, ["instrument_id", "column_name"]),
    (pj.return_histogram, pj.RETURN_HISTOGRAM_SQL, ["instrument_id", "bin"]),
    (pj.kernel_density, pj.KERNEL_DENSITY_SQL, ["instrument_id", "point"]),
    (pj.boxplot_outliers, pj.BOXPLOT_OUTLIERS_SQL, ["instrument_id", "trade_date"]),
    (pj.describe_numeric, pj.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    (pj.null_profile, pj.NULL_PROFILE_SQL, ["column_name"]),
    (pj.correlation_matrix, pj.CORRELATION_MATRIX_SQL, ["feature_a", "feature_b"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, keys):
    check_against_sql(spark, job, sql, data_dir(folder), keys, rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_missing_map_marks_chosen_rows(spark, folder):
    root = data_dir(folder)
    got = pj.missing_map(spark, root).toPandas()
    con = duck(root)
    n_rows = con.execute("SELECT count(*) FROM labelled_days").fetchone()[0]
    chosen = got.drop_duplicates("row_id").sort_values("row_id")
    assert len(chosen) == min(500, n_rows)
    assert chosen["position"].tolist() == list(range(len(chosen)))
    assert (got.groupby("row_id").size() == 26).all()
    truth = con.execute("UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id, market, trade_date,"
                        " target_class)) IS NULL OR isnan(COLUMNS(* EXCLUDE (row_id, market,"
                        " trade_date, target_class))) FROM labelled_days) ON COLUMNS(* EXCLUDE"
                        " (row_id)) INTO NAME column_name VALUE is_null").df()
    merged = got.merge(truth, on=["row_id", "column_name"], suffixes=("", "_t"))
    assert len(merged) == len(got)
    assert (merged["is_null"] == merged["is_null_t"]).all()
    again = pj.missing_map(spark, root).toPandas()
    assert sorted(again["row_id"].unique()) == sorted(got["row_id"].unique())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_describe_returns_approx_within_rank_error(spark, folder):
    root = data_dir(folder)
    got = pj.describe_returns_approx(spark, root).toPandas().set_index("asset_class")
    sql = ("WITH " + LATEST_BARS_CTE + " SELECT asset_class, log_return FROM returns "
           "JOIN instruments USING (instrument_id) WHERE log_return IS NOT NULL")
    r = duck(root).execute(sql).df()
    assert sorted(got.index) == sorted(r["asset_class"].unique())
    for cls, grp in r.groupby("asset_class"):
        v = np.sort(grp["log_return"].to_numpy())
        n = len(v)
        row = got.loc[cls]
        assert row["count"] == n
        assert np.isclose(row["mean"], v.mean())
        assert np.isclose(row["min"], v[0], rtol=1e-12) and np.isclose(row["max"], v[-1], rtol=1e-12)
        qs = [row[c] for c in ("p01", "p25", "p50", "p75", "p99")]
        assert qs == sorted(qs)
        for q, value in zip((0.01, 0.25, 0.5, 0.75, 0.99), qs):
            eps = 1e-12 * abs(value)
            lo = np.searchsorted(v, value - eps, "left")
            hi = np.searchsorted(v, value + eps, "right")
            assert hi > lo, "not an actual return"
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_kernel_density_of_odd_series(spark):
    # Made-up returns: far outliers, two values only, and series that have no density.
    rng = np.random.default_rng(5)
    series = {1: [*rng.standard_t(3, 5000) / 100, 2.0, -1.5], 2: [0.01, 0.02], 3: [0.01] * 3, 4: [0.01],
              5: [None, 0.01], 6: [0.01, float("nan"), 0.02], None: [0.01, 0.02]}
    rows = [(k, None if v is None else float(v)) for k, values in series.items() for v in values]
    returns = spark.createDataFrame(rows, "instrument_id long, log_return double")
    got = profile.kernel_density(returns, points=200, block_rows=700)
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()
    got = got.toPandas().sort_values(["instrument_id", "point"])
    assert got["instrument_id"].unique().tolist() == [1, 2, 6]
    assert got.loc[got["instrument_id"] == 6, ["x", "density"]].isna().all(axis=None)
    for k in (1, 2):
        r, part = np.array(series[k]), got[got["instrument_id"] == k]
        span, h = np.ptp(r), r.std(ddof=1) * len(r) ** -0.2
        x = np.linspace(r.min() - span / 2, r.max() + span / 2, 200)
        want = np.exp(-0.5 * ((x[:, None] - r) / h) ** 2).mean(axis=1) / (h * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(part["x"], x, rtol=1e-12)
        np.testing.assert_allclose(part["density"], want, rtol=1e-9, atol=1e-300)


def test_kernel_sums_leave_out_far_returns(monkeypatch):
    r, x = np.linspace(-1, 1, 4000), np.linspace(-2, 2, 1000)
    seen, exp = [], np.exp
    monkeypatch.setattr(profile.np, "exp", lambda z: seen.append(z.size) or exp(z))
    profile._kernel_sums(r, 0.01, x, 2048)
    assert sum(seen) < 0.15 * len(r) * len(x)
