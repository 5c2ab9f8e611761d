"""pitwall: lap-timing analytics on Spark.

Loads race and qualifying laps from a landed timing feed, validates them,
normalises each lap against its session's fastest, and builds a per-driver
scorecard (pace, consistency, session split, tyre degradation, compounds,
track types, team gaps) and k-means performance clusters. Every step is a
lazy ``DataFrame -> DataFrame`` function built on Spark SQL and Spark ML.
"""

__version__ = "0.1.0"
