"""Small builders for hand-made test rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import types as T

CLEAN_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("session_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

INDEX = T.StructType([T.StructField("ts", T.TimestampNTZType()), T.StructField("vix_close", T.DoubleType())])


def session_times(n: int, start: datetime = datetime(2026, 3, 2, 9, 15)) -> list[datetime]:
    """``n`` five-minute bar starts, 75 per weekday session, skipping weekends."""
    out, day = [], start
    while len(out) < n:
        if day.weekday() < 5:
            for k in range(75):
                if len(out) == n:
                    break
                out.append(day + timedelta(minutes=5 * k))
        day = day + timedelta(days=1)
    return out


def bars_df(spark, symbol: str, closes, volumes=None, highs=None, lows=None, times=None):
    times = times or session_times(len(closes))
    volumes = volumes if volumes is not None else [100] * len(closes)
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs is not None else c + 0.5
        lo = lows[i] if lows is not None else c - 0.5
        rows.append((symbol, times[i], times[i].date(), c, h, lo, c, volumes[i]))
    return spark.createDataFrame(rows, CLEAN_BARS)


def index_df(spark, rows):
    return spark.createDataFrame(rows, INDEX)
