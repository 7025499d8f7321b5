"""Spatial joins, statistics, rasters and maps on plain PySpark DataFrames."""

import sys

from pyspark import cloudpickle

# Pickle this package's executor-side functions by value, so executors need NumPy and PyArrow
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
