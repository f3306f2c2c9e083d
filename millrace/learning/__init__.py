"""Clustering and regression.

Spark aggregates the points into a few sums per cluster or batch. Model updates collect only these
aggregates to the driver, never the points themselves.
"""
