"""Statistical models over the quarterly panel: trends, regimes, clusters and forecasts."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines that run inside tasks by value, so executors do not need panelkit installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
