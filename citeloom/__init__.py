"""Consolidate, cluster and analyse a bibliographic citation corpus on Spark."""

__version__ = "0.1.0"
