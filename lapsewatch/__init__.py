"""Customer-lapse analytics on Spark.

Each customer's history provides a baseline for how long they are typically inactive. The library
builds per-customer gap profiles from activity logs, keeps them up to date, and scores how unusual
the current period of inactivity is.
"""

__version__ = "0.1.0"
