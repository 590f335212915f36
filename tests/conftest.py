import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from barline.session import build_session

TABLES = ["bars", "instruments", "sessions", "macro_releases", "fx_rates", "forecasts",
          "epoch_losses", "labelled_days"]


def data_dir(name: str) -> str:
    """A table folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="barline-tests")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _nested(v):
    """Nested lists of numbers, rounded, with NaN and None both shown as None."""
    if isinstance(v, np.ma.MaskedArray):
        v = v.tolist()
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_nested(x) for x in v]
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return float(v) + 0.0


def _close(x, y, rtol, atol) -> bool:
    """Recursive equality of nested values, numbers within tolerance."""
    if isinstance(x, list) and isinstance(y, list):
        return len(x) == len(y) and all(_close(a, b, rtol, atol) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rtol, abs_tol=atol)
    return x == y


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object:
            sample = next((v for v in s if v is not None and not (isinstance(v, float) and math.isnan(v))), None)
            if sample is not None and hasattr(sample, "year"):
                out[c] = pd.to_datetime(s)
            elif isinstance(sample, (list, np.ndarray)):
                out[c] = s.map(lambda v: None if v is None else _nested(v))
        elif str(s.dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(s)
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys, rtol=1e-7, atol=1e-9):
    """Compare two result tables by key, numbers within tolerance, nulls equal to nulls."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual).sort_values(list(keys)).reset_index(drop=True)
    e = _normalise(expected).sort_values(list(keys)).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yv = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            assert (np.isnan(xv) == np.isnan(yv)).all(), f"null mismatch in {c}"
            ok = np.isnan(xv) | np.isclose(xv, yv, rtol=rtol, atol=atol)
            assert ok.all(), f"{c}: {xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [p for p in zip(xs, ys) if not _close(p[0], p[1], rtol, atol)]
            assert not bad, f"{c} differs: {bad[:3]}"


def check_against_sql(spark, job, sql, root, keys, **kw):
    actual = job(spark, root).toPandas()
    expected = duck(root).execute(sql).df()
    assert_same(actual, expected, keys, **kw)
    return actual
