"""tickwatch: market tick analytics on Spark.

Replicated exchange dump lines are cleansed into ticks, rolled up into one- or
five-minute bars per instrument, compared with each instrument's normal
activity to raise surge alerts, and reduced to a daily watchlist of
instruments that surge repeatedly.  The same DataFrame operators serve batch
replay (``tickwatch.plans``) and Structured Streaming (``tickwatch.streaming``).
"""

__version__ = "0.1.0"
