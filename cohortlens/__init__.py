"""Cohort, segment and time-to-event analysis on Spark."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
