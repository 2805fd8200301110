"""tidewise: threshold-exceedance forecasting over many keyed time series on Spark.

The library turns raw gauge readings into daily features, labelled history
windows, tuned boosted-tree ensembles and batch exceedance scores.  Every
step is a DataFrame transformation, so Catalyst plans the work and the same
code runs on a laptop or on a cluster.
"""

__version__ = "0.3.0"

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
