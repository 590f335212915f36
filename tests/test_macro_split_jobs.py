import pytest

from barline.plans import macro_jobs as mj
from barline.plans import split_jobs as sj
from conftest import check_against_sql, data_dir

CASES = [
    (mj.macro_latest_vintage, mj.MACRO_LATEST_VINTAGE_SQL, ["indicator", "region", "period_start"]),
    (mj.release_gaps, mj.RELEASE_GAPS_SQL, ["indicator", "region"]),
    (mj.asof_macro_align, mj.ASOF_MACRO_ALIGN_SQL,
     ["exchange", "session_date", "indicator", "region"]),
    (mj.fx_daily_returns, mj.FX_DAILY_RETURNS_SQL, ["pair", "rate_date"]),
    (mj.calendar_mismatch, mj.CALENDAR_MISMATCH_SQL, ["instrument_id", "trade_date", "kind"]),
    (sj.time_split, sj.TIME_SPLIT_SQL, ["instrument_id", "trade_date"]),
    (sj.walk_forward_folds, sj.WALK_FORWARD_FOLDS_SQL, ["instrument_id", "fold_id"]),
    (sj.assign_folds, sj.ASSIGN_FOLDS_SQL, ["instrument_id", "fold_id", "trade_date"]),
    (sj.standardize_train_only, sj.STANDARDIZE_TRAIN_ONLY_SQL, ["instrument_id", "trade_date"]),
    (sj.lookback_windows, sj.LOOKBACK_WINDOWS_SQL, ["instrument_id", "trade_date"]),
    (sj.window_patches, sj.WINDOW_PATCHES_SQL, ["instrument_id", "trade_date", "patch_no"]),
    (sj.sigma_labels, sj.SIGMA_LABELS_SQL, ["instrument_id", "trade_date"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, keys):
    check_against_sql(spark, job, sql, data_dir(folder), keys, rtol=1e-7, atol=1e-9)
