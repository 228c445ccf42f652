"""quantlane: a Spark engine that turns intraday market bars into ranked option signals.

Operators are plain ``DataFrame -> DataFrame`` functions keyed by ``symbol``,
so one job covers any number of instruments.
"""

__version__ = "0.1.0"
