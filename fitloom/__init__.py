"""Data exploration, feature preparation, model fitting and text mining as PySpark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so it need not be installed on executors. They still need NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
