import numpy as np
import pandas as pd
import pytest
from barline.plans import classify_jobs as cj
from barline.sources.tables import LABELLED_FEATURES
from conftest import data_dir, duck


def _brute_knn_impute(df: pd.DataFrame, k: int = 5) -> pd.DataFrame:
    x = df[LABELLED_FEATURES].to_numpy(dtype=float)
    ids = df["row_id"].to_numpy()
    d = x.shape[1]
    out = x.copy()
    means = np.nanmean(x, axis=0)
    for i in np.flatnonzero(np.isnan(x).any(axis=1)):
        diff = x[i] - x
        present = ~np.isnan(diff)
        shared = present.sum(axis=1)
        dist = np.sqrt(np.where(present, diff, 0.0).__pow__(2).sum(axis=1) * d / np.maximum(shared, 1))
        dist[shared == 0] = np.inf
        dist[i] = np.inf
        for c in np.flatnonzero(np.isnan(x[i])):
            ok = np.flatnonzero(~np.isnan(x[:, c]) & np.isfinite(dist))
            if len(ok) == 0:
                out[i, c] = means[c]
                continue
            order = ok[np.lexsort((ids[ok], dist[ok]))][:k]
            out[i, c] = x[order, c].mean()
    res = df.copy()
    res[LABELLED_FEATURES] = out
    return res


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_impute_knn_matches_brute_force(spark, folder):
    root = data_dir(folder)
    src = duck(root).execute("SELECT * FROM labelled_days ORDER BY row_id").df()
    for c in LABELLED_FEATURES:
        src[c] = src[c].astype(float)
    want = _brute_knn_impute(src).set_index("row_id")
    got = cj.impute_knn(spark, root).toPandas().set_index("row_id").loc[want.index]
    for c in LABELLED_FEATURES:
        assert np.allclose(got[c].to_numpy(float), want[c].to_numpy(float), rtol=1e-9,
                           equal_nan=True), c


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_smote_balances_and_interpolates_inside_class(spark, folder):
    got = cj.smote(spark, data_dir(folder)).toPandas()
    sizes = got.groupby("target_class").size()
    assert sizes.nunique() == 1
    for cls, grp in got.groupby("target_class"):
        real = np.vstack(grp[~grp["is_synthetic"]]["features"].to_numpy())
        fake = grp[grp["is_synthetic"]]
        assert fake["row_id"].isna().all()
        if len(fake):
            f = np.vstack(fake["features"].to_numpy())
            assert (f >= real.min(axis=0) - 1e-9).all() and (f <= real.max(axis=0) + 1e-9).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adasyn_roughly_balances(spark, folder):
    got = cj.adasyn(spark, data_dir(folder)).toPandas()
    sizes = got.groupby("target_class").size()
    originals = got[~got["is_synthetic"]].groupby("target_class").size()
    assert (sizes >= originals).all()
    assert (sizes - sizes.max()).abs().max() <= len(sizes) + max(1, int(0.25 * sizes.max()))


def _made_points(n: int, missing: float) -> np.ndarray:
    """Made-up points in which two of four features vary much; the last 400 are copies of one point."""
    rng = np.random.default_rng(8)
    pts = rng.normal(size=(n, 4)) * [50, 20, 1, 1]
    pts[-400:] = pts[0]
    pts[:, 1:][rng.random((n, 3)) < missing] = np.nan
    return pts
