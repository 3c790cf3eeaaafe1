"""Warmth-anomaly analytics on Spark.

Raw monthly temperature readings (global, per country, per state, per city) are
stored as bronze tables, cleaned into silver tables, turned into per-place
indicators (level, all-time baseline, anomaly, spread and a high-risk label) in
gold tables, summarised for dashboards, and used to train and apply a
logistic-regression risk classifier.  Everything is expressed with DataFrame
and Spark ML calls so that Catalyst plans it and the work scales with the
cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
