"""Exchange wall-clock conversion gives the same answer in any session zone."""

from __future__ import annotations

from datetime import datetime, timezone

from quantlane.functions.timeutil import to_exchange_time, within_hours


def _local_times(spark):
    instants = [datetime(2026, 3, 2, 3, 45, tzinfo=timezone.utc), datetime(2026, 3, 8, 10, 0, 0, 500, tzinfo=timezone.utc),
                datetime(2026, 11, 1, 6, 30, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    return [tuple(r) for r in df.select(to_exchange_time("ts").alias("l"),
                                        within_hours(to_exchange_time("ts")).alias("open")).collect()]


def test_same_wall_clock_in_utc_and_other_session_zones(spark):
    expected = _local_times(spark)
    assert expected[0] == (datetime(2026, 3, 2, 9, 15), True)
    assert expected[2] == (datetime(2026, 11, 1, 12, 0), True)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _local_times(spark) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_larger_print_tables_are_shared_by_more_tasks(spark, small_dir):
    from quantlane.operators.resample import bars_resample
    from quantlane.sources.tables import read_table
    from quantlane.sources.ticks import arrival_report

    ticks = read_table(spark, small_dir, "ticks")
    splits = ticks.rdd.getNumPartitions()
    for job in (arrival_report, bars_resample):
        once, more = (job(x)._jdf.queryExecution().optimizedPlan().toString()
                      for x in (ticks, ticks.union(ticks).union(ticks)))
        assert f"], {16 * splits}" in once and f"], {48 * splits}" in more


def test_arrival_report_matches_a_direct_count(spark, small_dir):
    import pandas as pd

    from quantlane.sources.tables import read_table
    from quantlane.sources.ticks import arrival_report

    ticks = read_table(spark, small_dir, "ticks")
    report = arrival_report(ticks).toPandas()
    raw = ticks.toPandas().drop_duplicates("tick_id")
    local = raw["ts"] + pd.Timedelta(minutes=330)
    window_start = local.dt.floor("5min")
    late = raw["received_at"] > (window_start + pd.Timedelta(minutes=15) - pd.Timedelta(minutes=330))
    frame = pd.DataFrame({"symbol": raw["symbol"], "session_date": local.dt.date, "late": late})
    want = frame.groupby(["symbol", "session_date"]).agg(n_prints=("late", "size"), n_late=("late", "sum"))
    got = report.set_index(["symbol", "session_date"]).sort_index()
    assert list(got.index) == list(want.sort_index().index)
    assert (got["n_prints"].to_numpy() == want.sort_index()["n_prints"].to_numpy()).all()
    assert (got["n_late"].to_numpy() == want.sort_index()["n_late"].to_numpy()).all()
