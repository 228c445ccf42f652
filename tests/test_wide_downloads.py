"""Wide CSV downloads with odd tickers, column orders and cells."""

from __future__ import annotations

import os
from datetime import datetime

from quantlane.plans import jobs
from quantlane.sources.wide_downloads import read_wide_downloads

#: Made-up downloads. The second one is newer and corrects a bar of the first.
FIRST = '''Close A.B,Open A.B,Datetime,High A.B,Low A.B,Volume A.B,"Open x, ""y""","High x, ""y""","Low x, ""y""","Close x, ""y""","Volume x, ""y"""
2.5,2.0,2026-03-02 03:45:00+00:00,3.0,1.5,100,,,,,
,,2026-03-02 03:50:00+00:00,,,,7,8,6,7.5,12.0
2.5,,2026-03-02 03:55:00+00:00,3.0,1.5,100,1,1,1,1,none
9,9,not a time,9,9,9,9,9,9,9,9
'''
SECOND = """Date,Open a.b,High a.b,Low a.b,Close a.b,Volume a.b,Open A.B,High A.B,Low A.B,Close A.B,Volume A.B
2026-03-02 09:15:00,1,1,1,1,0,2.0,3.0,1.5,2.75,110
"""


def test_tickers_are_read_from_headers(spark, scratch):
    for i, text in enumerate((FIRST, SECOND)):
        path = os.path.join(scratch, f"download{i}.csv")
        with open(path, "w") as file:
            file.write(text)
        os.utime(path, (1e9 + i, 1e9 + i))
    assert read_wide_downloads(spark, scratch).count() == 6
    found = {(r["symbol"], r["ts"]): tuple(r)[3:] for r in jobs.wide_downloads_ingest(spark, scratch).collect()}
    opening = datetime(2026, 3, 2, 9, 15)
    assert found == {
        ("A.B", opening): (2.0, 3.0, 1.5, 2.75, 110),
        ("a.b", opening): (1.0, 1.0, 1.0, 1.0, 0),
        ('x, "y"', datetime(2026, 3, 2, 9, 20)): (7.0, 8.0, 6.0, 7.5, 12)}
