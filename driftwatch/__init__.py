"""Snow-depth estimation from buried temperature probes, on Spark.

Loggers with temperature probes at several heights are read from a folder
listing and their data lines, rolled up to daily per-probe statistics and
vertical gradients, joined to manual depth surveys, and used to train and
validate a random-forest depth model per campaign.  Every step is a Spark
DataFrame job; see ``driftwatch.jobs`` for the named queries.
"""

__all__ = ["profiles", "session", "jobs"]
