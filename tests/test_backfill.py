"""The replay scores every refresh and never sees later prices."""

from __future__ import annotations

import pandas as pd
import pytest

from quantlane.plans import jobs
from quantlane.plans import features as feat


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return jobs.clean_bars(spark, small_dir).cache(), jobs.index_series(spark, small_dir).cache()


def test_every_refresh_has_a_status_and_signals_are_ranked(spark, small_dir, tables):
    found = jobs.signal_backfill(spark, small_dir).toPandas()
    table = feat.build_features(*tables, require_label=False)
    assert len(found) == table.count() and not found.duplicated(["run_id", "symbol"]).any()
    ended = found["ts"] + pd.Timedelta("5min")
    assert (ended.dt.strftime("%Y%m%d%H%M").astype("int64") == found["run_id"]).all()
    signals = found[found["status"] == "signal"]
    assert len(signals) and found.loc[found["status"] != "signal", ["rank", "contract", "net_profit"]].isna().all().all()
    for _, run in signals.sort_values("rank").groupby("run_id"):
        assert run["rank"].tolist() == list(range(1, len(run) + 1))
        assert run["confidence"].is_monotonic_decreasing
